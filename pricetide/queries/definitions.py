"""SQL statements of the basic notions, from which the queries' ``*_SQL`` constants are built.

They spell out each definition in the plainest way, with none of the jobs' shortcuts.
"""

from pricetide.queries.common import BASE_DATE

BASE_DATE_SQL = f"DATE '{BASE_DATE}'"
USABLE_PRICE = "price > 0 AND isfinite(price)"
USABLE_WEIGHT = "weight > 0 AND isfinite(weight)"
IS_LATE = "load_time::DATE > change_date + 1"

LASPEYRES = "sum(price * weight) / sum(base_price * weight)"
PAASCHE = "sum(price * price * weight / base_price) / sum(price * weight)"
FISHER = f"sqrt(({LASPEYRES}) * ({PAASCHE}))"

POOLED_PRICES = f"""
    SELECT change_date AS date, product_id, exp(avg(ln(price))) AS price
    FROM product_price WHERE {USABLE_PRICE} GROUP BY change_date, product_id
"""

SNAPSHOT_WEIGHTS = f"""
    SELECT dt AS date, product_id, sum(weight) AS weight
    FROM product_full WHERE {USABLE_WEIGHT} GROUP BY dt, product_id
"""

POOLED_BASKET = f"""
    SELECT product_id, price AS base_price, weight
    FROM ({POOLED_PRICES}) JOIN ({SNAPSHOT_WEIGHTS}) USING (date, product_id) WHERE date = {BASE_DATE_SQL}
"""

WEIGHT_DAYS = f"SELECT DISTINCT dt AS date FROM product_full WHERE {USABLE_WEIGHT}"


def replace_nan(column: str, substitute: str) -> str:
    """Parquet statistics leave NaN out, which makes DuckDB fold a plain ``isnan`` to false."""
    return f"if({column}::VARCHAR LIKE '%nan', {substitute}, {column}) AS {column}"


def price_days(prices: str = "product_price") -> str:
    return f"SELECT DISTINCT change_date AS date FROM {prices} WHERE {USABLE_PRICE}"


def explicit_bases(*days: object) -> str:
    """Base dates taken as they are."""
    return " UNION ALL ".join(f"SELECT DATE '{day}' AS base_date" for day in days)


def resolved_bases(first: object, last: object, prices: str = "product_price") -> str:
    """The base date that each requested date of a range leads to; null if the request fails."""
    return f"""
        WITH weighted AS ({WEIGHT_DAYS}), priced AS ({price_days(prices)}),
        requests AS (
            SELECT day::DATE AS requested_date
            FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) AS days(day)
        ),
        first_move AS (
            SELECT requested_date, coalesce(date, (SELECT min(date) FROM weighted)) AS reached
            FROM requests LEFT JOIN weighted ON date = requested_date
        ),
        second_move AS (
            SELECT requested_date, coalesce(date, (SELECT min(date) FROM priced)) AS reached
            FROM first_move LEFT JOIN priced ON date = first_move.reached
        )
        SELECT requested_date, date AS base_date
        FROM second_move LEFT JOIN weighted ON date = reached
    """


EXPLICIT_BASE = explicit_bases(BASE_DATE)
RESOLVED_BASE = resolved_bases(BASE_DATE, BASE_DATE)
USABLE_BASES = f"SELECT date AS base_date FROM ({WEIGHT_DAYS} INTERSECT {price_days()})"


def daily_prices(prices: str = "product_price") -> str:
    return f"""
        SELECT change_date AS date, product_id, category_id,
               exp(avg(ln(price))) AS price, count(*) AS sightings
        FROM {prices} WHERE {USABLE_PRICE} GROUP BY change_date, product_id, category_id
    """


def matched_terms(bases: str = EXPLICIT_BASE, prices: str = "product_price") -> str:
    """Every pairing of a daily price with a base price and a base weight of its product."""
    return f"""
        WITH daily AS ({daily_prices(prices)})
        SELECT base_date, now.date, now.product_id, now.category_id,
               base.category_id AS base_category_id, now.price, base.price AS base_price, weight
        FROM ({bases})
        JOIN daily AS base ON base.date = base_date
        JOIN daily AS now ON now.product_id = base.product_id AND now.date >= base_date
        JOIN product_full AS listed ON listed.product_id = base.product_id AND dt = base_date
        WHERE {USABLE_WEIGHT}
    """


def expand_index_levels(rows: str) -> str:
    """Each row once for its category and once for the total."""
    return f"""
        SELECT 'category' AS index_level, * FROM ({rows})
        UNION ALL SELECT 'total', * REPLACE (0 AS category_id) FROM ({rows})
    """


def index_table(bases: str = EXPLICIT_BASE, prices: str = "product_price") -> str:
    """The three indices side by side."""
    return f"""
        SELECT base_date, date, index_level, category_id,
               if(isfinite({LASPEYRES}), {LASPEYRES}, NULL) AS laspeyres,
               if(isfinite({PAASCHE}), {PAASCHE}, NULL) AS paasche,
               if(isfinite({FISHER}), {FISHER}, NULL) AS fisher
        FROM ({expand_index_levels(matched_terms(bases, prices))})
        GROUP BY base_date, date, index_level, category_id
    """


def index_results(bases: str = RESOLVED_BASE, prices: str = "product_price") -> str:
    """The rows of the result table."""
    return f"""
        SELECT DISTINCT date, index_level, category_id,
               if(index_level = 'total', 'ALL', coalesce(names.category, '')) AS category_name,
               index_type, index_value, base_date
        FROM ({index_table(bases, prices)})
             UNPIVOT (index_value FOR index_type IN (laspeyres, paasche, fisher))
        LEFT JOIN category AS names USING (category_id)
    """


DAILY_PRICES = daily_prices()
MATCHED_TERMS = matched_terms()
RESULTS = index_results()
SERIES = f"SELECT DISTINCT date, index_level, category_id, index_type, index_value FROM ({RESULTS})"
FISHER_SERIES = (
    f"SELECT * EXCLUDE (index_type) FROM ({SERIES}) WHERE index_type = 'fisher'"
)

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_missing(cell: str) -> str:
    words = "'', 'null', 'NULL', 'None', 'none', 'nan', 'NaN', 'NAN', 'NA', '#N/A'"
    return f"coalesce({strip_whitespace(cell)} IN ({words}), true)"


def as_text(cell: str) -> str:
    return f"if({is_missing(cell)}, '', {strip_whitespace(cell)})"


def _extract_numeric_literal(cell: str) -> str:
    digits = r"\d+(_\d+)*"
    number = rf"^[+-]?({digits}(\.({digits})?)?|\.{digits})([eE][+-]?{digits})?$"
    plain = f"translate({strip_whitespace(cell)}, '０１２３４５６７８９', '0123456789')"
    return f"replace(regexp_extract({plain}, '{number}'), '_', '')"


def as_double(cell: str) -> str:
    value = f"try_cast({_extract_numeric_literal(cell)} AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def as_integer(cell: str) -> str:
    return f"""
        if(regexp_matches({_extract_numeric_literal(cell)}, '[.eE]'),
           try_cast(trunc({as_double(cell)}) AS BIGINT),
           try_cast({_extract_numeric_literal(cell)} AS BIGINT))
    """


def as_day(cell: str) -> str:
    clock = r"( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?"
    iso_clock = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    forms = (
        (rf"(\d{{4}}-\d\d?-\d\d?){clock}", "%Y-%m-%d"),
        (rf"(\d{{4}}/\d\d?/\d\d?){clock}", "%Y/%m/%d"),
        (r"(\d{8})", "%Y%m%d"),
        (r"(\d{4}\.\d\d?\.\d\d?)", "%Y.%m.%d"),
        (rf"(\d{{4}}-\d\d-\d\d){iso_clock}", "%Y-%m-%d"),
        (r"(\d\d?/\d\d?/\d{4})", "%m/%d/%Y"),
        (r"(\d\d?/\d\d?/\d{4})", "%d/%m/%Y"),
        (r"([A-Za-z]{3} \d\d?, \d{4})", "%b %d, %Y"),
        (r"(\d\d? [A-Za-z]{3} \d{4})", "%d %b %Y"),
    )
    readings = ", ".join(
        f"try_strptime(regexp_extract({strip_whitespace(cell)}, '^{pattern}$', 1), '{layout}')::DATE"
        for pattern, layout in forms
    )
    return f"if(year(coalesce({readings})) > 0, coalesce({readings}), NULL)"
