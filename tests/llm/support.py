"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "  two  spaces\tand a tab \r\n next ",
    "<s> <|endoftext|> </s> <0x41> <unk>",
    "Ünïcödé ǅ İ ß ﬁ e\u0301 \u00a0 \u3000 \x00 \x85 \ufffd \U0001f9ea",
    "绿茶和红茶，没有空格。" * 3,
    "слова через пробел и всё",
    "1234567890 !!! ???",
]

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "document",
    "lines",
    "covered",
    "features",
    "probability",
    "prediction",
    "label",
    "raw",
    "block",
    "tokens",
    "origin",
    "budget",
    "word",
    "hash",
    "term",
    "node",
    "root",
    "size",
    "decision",
    "encoded",
    "vector",
    "message",
    "depth",
    "a.b",
    "c `d`",
)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), schema_ddl)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, each with its name as its value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names))
    )


def keeps_clashes(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ten ru sha the in er"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
