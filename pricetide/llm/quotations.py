"""Reconstruct conversations from messages that quote each other, such as emails and forum posts.

The input columns are ``conv_id``, the mailing list or board within which quotes are matched;
``turn``, which increases chronologically; ``role``; and ``text``. Other columns are not read.

A null ``conv_id`` is treated as its own board, a null ``turn`` sorts first, a null role stays null,
and null text is treated as empty. Identical rows are deduplicated. Distinct messages with the same
turn are all kept, but are never linked to each other. Empty input yields an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.session import materialize, materialize_and_count

_QUOTE_MARKERS = r"(?:[ \t]*+>)*+"
_PARAGRAPH = rf"(?md)^({_QUOTE_MARKERS})[ \t]*+\S.*+(?:\n\1(?![ \t]*+>)[ \t]*+\S.*+)*+"
_QUOTED_LINE = r"(?md)^[ \t]*+>.*+"

# A short line such as "On Monday, Ann wrote:" preceding a quote, in four languages.
_ATTRIBUTION = r"(?mdU)^(?=.{0,200}+$).*\b(?:wrote|writes|schrieb|a écrit|escribió)\b.*:[ \t]*+\n(?=\s*+>)"


def link_quotes(messages: DataFrame, min_chars: int = 12) -> DataFrame:
    """Find the quoted source message for each message and quote depth.

    Paragraphs and lines are matched on a hash of their lowercased letters and digits, so a quote
    may be rewrapped or trimmed to a few lines. A passage's source is the earliest message that
    contains it unquoted. If several sources match at one depth, the one with the most quoted
    characters is chosen, with frequent passages down-weighted. Ties go to the latest source.

    Args:
        min_chars: Minimum length for a line to be matched separately from its paragraph. Shorter
            lines are too common to identify a source.

    Returns:
        ``conv_id``, ``turn``, ``depth`` (1-based), and ``quoted_turn``.
    """
    return _match_quotes_to_sources(_with_message_key(messages), min_chars).select(
        "message.conv_id",
        "message.turn",
        "depth",
        F.col("original.turn").alias("quoted_turn"),
    )


def build_conversations(
    messages: DataFrame, min_chars: int = 12, part_messages: int = 256
) -> DataFrame:
    """Assign each message to one conversation, in reply order and with quoted text removed.

    A message's parent is the source at its lowest matched quote depth; see `link_quotes`. The first
    reply continues the parent's conversation. Later replies start new ones, as do messages with no
    matched quote. Each conversation is therefore a chain, even if a post has thousands of replies.

    Args:
        part_messages: Maximum messages per output row. Longer conversations span several rows.

    Returns:
        ``conv_id``, ``first_turn``, ``part`` (0-based), ``messages`` (an array of ``turn``,
        ``reply_to``, ``role`` and ``content``), and ``transcript`` (the messages as one string).
    """
    keyed_df = _with_message_key(messages)
    contents_df = keyed_df.select(
        "message", "role", _strip_quotes(F.col("text")).alias("content")
    )
    parents_df = materialize(
        _match_quotes_to_sources(keyed_df, min_chars)
        .groupBy("message")
        .agg(F.min_by("original", "depth").alias("parent")),
        "replies",
    )
    positions_df = _compute_chain_positions(
        parents_df.groupBy("parent").agg(F.min("message").alias("message"))
    )
    position = F.coalesce("place", F.lit(0))
    entry = F.struct(
        "message.turn", F.col("parent.turn").alias("reply_to"), "role", "content"
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(position, entry.alias("entry")))
    )["entry"]
    lines = F.transform(
        "messages",
        lambda message: F.concat_ws(": ", message["role"], message["content"]),
    )
    return (
        contents_df.dropDuplicates(["message"])
        .join(parents_df, "message", "left")
        .join(positions_df, "message", "left")
        .groupBy(
            F.coalesce("head", "message").alias("first"),
            F.floor(position / part_messages).alias("part"),
        )
        .agg(sorted_entries.alias("messages"))
        .select(
            "first.conv_id",
            F.col("first.turn").alias("first_turn"),
            "part",
            "messages",
            F.array_join(lines, "\n\n").alias("transcript"),
        )
    )


def _with_message_key(messages: DataFrame) -> DataFrame:
    """Return a non-null, time-ordered ``message`` key with ``role`` and cleaned ``text``."""
    message_key = F.struct(
        "conv_id", "turn", F.xxhash64(F.isnull("role"), "role", "text").alias("digest")
    )
    cleaned_text = F.regexp_replace(
        F.regexp_replace("text", r"\r\n?", "\n"), _ATTRIBUTION, ""
    )
    df = messages.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    return df.select(message_key.alias("message"), "role", cleaned_text.alias("text"))


def _strip_quotes(text: Column) -> Column:
    unquoted_text = F.regexp_replace(
        F.regexp_replace(text, _QUOTED_LINE, ""), r"\n{3,}", "\n\n"
    )
    return F.btrim(unquoted_text, F.lit(" \t\n"))


def _extract_passages(keyed_df: DataFrame, min_chars: int) -> DataFrame:
    """Return ``depth`` (0 if unquoted), ``passage`` and ``chars`` per paragraph and long line."""
    paragraph = F.col("paragraph")
    quote_markers = F.regexp_extract(paragraph, f"^{_QUOTE_MARKERS}", 0)
    lines = F.split(F.regexp_replace(F.lower(paragraph), r"[^\p{L}\p{N}\n]+", ""), "\n")
    long_lines = F.filter("lines", lambda line: F.length(line) >= min_chars)
    full_paragraph = F.array(F.array_join("lines", ""))
    paragraphs = F.regexp_extract_all("text", F.lit(_PARAGRAPH), 0)
    return (
        keyed_df.select("message", F.explode(paragraphs).alias("paragraph"))
        .select(
            "message",
            F.regexp_count(quote_markers, F.lit(">")).alias("depth"),
            lines.alias("lines"),
        )
        .withColumn(
            "words",
            F.explode(F.array_remove(F.array_union(full_paragraph, long_lines), "")),
        )
        .select(
            "message",
            "depth",
            F.xxhash64("message.conv_id", "words").alias("passage"),
            F.length("words").alias("chars"),
        )
    )


def _match_quotes_to_sources(keyed_df: DataFrame, min_chars: int) -> DataFrame:
    passages_df = materialize(_extract_passages(keyed_df, min_chars), "passages")
    is_unquoted = F.col("depth") == 0
    sources_df = (
        passages_df.filter(is_unquoted)
        .groupBy("passage")
        .agg(F.min("message").alias("original"), F.count("*").alias("writers"))
    )
    is_earlier = F.struct("original.turn") < F.struct("message.turn")
    # Materialize both join sides so Spark can split partitions skewed by heavily quoted passages.
    matched_df = passages_df.filter(~is_unquoted).join(
        materialize(sources_df, "originals"), "passage"
    )
    return (
        matched_df.filter(is_earlier)
        .groupBy("message", "depth", "original")
        .agg(F.sum(F.col("chars") / F.col("writers")).alias("evidence"))
        .groupBy("message", "depth")
        .agg(
            F.max(F.struct(F.round("evidence", 6), "original"))["original"].alias(
                "original"
            )
        )
    )


def _compute_chain_positions(edges_df: DataFrame) -> DataFrame:
    """Compute each message's chain ``head`` and position (``place``) from its ``parent`` link.

    Uses pointer jumping: each iteration doubles the distance to the referenced ancestor. The join
    is not skewed, because messages only share an ancestor once they have reached their head, after
    which they are excluded from the join.
    """
    is_unresolved = F.col("open")
    positions_df = edges_df.select(
        "message",
        F.col("parent").alias("head"),
        F.lit(1).cast("long").alias("place"),
        F.lit(True).alias("open"),
    )
    positions_df, unresolved_count = materialize_and_count(
        positions_df, "chains", is_unresolved
    )
    while unresolved_count:
        ancestors_df = positions_df.select(
            F.col("message").alias("head"),
            F.struct("head", "place", "open").alias("before"),
        )
        updated_df = (
            positions_df.filter(is_unresolved)
            .join(ancestors_df, "head", "left")
            .select(
                "message",
                F.coalesce("before.head", "head").alias("head"),
                (F.col("place") + F.coalesce("before.place", F.lit(0))).alias("place"),
                F.coalesce("before.open", F.lit(False)).alias("open"),
            )
        )
        positions_df, unresolved_count = materialize_and_count(
            positions_df.filter(~is_unresolved).unionByName(updated_df),
            "chains",
            is_unresolved,
        )
    return positions_df.drop("open")
