"""Detect and decode UTF-8 and GB18030 (a superset of GBK and GB2312) inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import settings

UTF8 = "utf-8"
UTF8_WITH_BOM = "utf-8-sig"
GB18030 = "gb18030"
UNDECODABLE = "none"

_BYTE_ORDER_MARK = "\ufeff".encode()

# Let `decode` use GB18030 and replace invalid bytes instead of failing. An expression captures
# these settings when it is resolved, so they do not need to be set at execution time.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def as_byte_text(content: Column) -> Column:
    """Map each byte to one character, to locate commas, quotes and line endings before decoding.

    Neither UTF-8 nor GB18030 uses those bytes inside a multibyte character.
    """
    return F.decode(content, "ISO-8859-1")


def as_bytes(byte_text: Column) -> Column:
    """Convert the output of `as_byte_text` back to bytes."""
    return F.encode(byte_text, "ISO-8859-1")


def strip_bom(content: Column) -> Column:
    """Remove the leading UTF-8 byte-order mark (BOM). Assumes ``content`` starts with one."""
    return F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))


def add_charset_flags(df: DataFrame) -> DataFrame:
    """Add ``has_mark``, ``is_utf8`` and ``is_gb18030`` for the bytes in ``content``."""
    content = F.col("content")
    with settings(df.sparkSession, _LENIENT_DECODING):
        return df.withColumns(
            {
                "has_mark": F.substring(content, 1, len(_BYTE_ORDER_MARK))
                == _BYTE_ORDER_MARK,
                "is_utf8": F.is_valid_utf8(content.cast("string")),
                # Invalid bytes are replaced on decode, so they fail the round trip.
                "is_gb18030": F.encode(F.decode(content, GB18030), GB18030) == content,
            }
        )


def detect_charset() -> Column:
    """Detect the charset from the `add_charset_flags` columns; UTF-8 takes precedence."""
    return (
        F.when(
            F.col("is_utf8"), F.when(F.col("has_mark"), UTF8_WITH_BOM).otherwise(UTF8)
        )
        .when(F.col("is_gb18030"), GB18030)
        .otherwise(UNDECODABLE)
    )


def decode_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Decode binary columns using each row's ``charset``, returning null for `UNDECODABLE`."""
    charset = F.col("charset")

    def decode_column(column: str) -> Column:
        return F.when(charset == GB18030, F.decode(column, GB18030)).when(
            charset != UNDECODABLE, F.col(column).cast("string")
        )

    with settings(df.sparkSession, _LENIENT_DECODING):
        return df.withColumns({column: decode_column(column) for column in columns})
