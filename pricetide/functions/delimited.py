"""Parse CSV text into records and fields.

A field that starts with a double quote may contain commas, line breaks and doubled quotes. Quotes
elsewhere are literal, as are backslashes. Records end at LF, CRLF or the end of the input.
All regex quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or ``''`` if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    content = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def ends_inside_quotes(lines: Column) -> Column:
    """Check whether complete lines, starting at a record boundary, end inside a quoted field."""
    return ~lines.rlike(rf"\A(?:{_CLOSED_FIELD}[,\n])*+{_CLOSED_FIELD}\z")
