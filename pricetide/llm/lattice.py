"""Segmenting words into pieces as a relational lattice, in SQL functions alone."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.vocabulary import Vocabulary

# A unigram model charges this much more for an unknown character than for its rarest piece.
_UNKNOWN_PENALTY = 10

# From this many characters on, a substring is tried only if a piece of its length ends like it.
_SUFFIX_LENGTH = 4
_SHORT_LENGTHS = list(range(_SUFFIX_LENGTH - 1, 0, -1))


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``ids`` of ``word`` to each distinct row; null and empty words get no row.

    Every substring that could be a piece is joined to the piece table, whose size the model
    fixes. The matches are the edges of the word's lattice. A Viterbi fold keeps the best edge into
    each position and then walks back from the end. A character without a piece becomes its bytes.
    Rows that are already partitioned by some of their columns are not shuffled again.
    """
    pieces = vocabulary.pieces
    end, start = F.col("end"), F.col("start")
    if vocabulary.by_merges:
        advance = _select_bpe_edge
        unknown = {"mark": -1, "tail": 0}
    else:
        lowest = pc.min(pieces["mark"]).as_py()
        advance = _select_unigram_edge
        unknown = {"mark": lowest - _UNKNOWN_PENALTY}
    edge = F.struct(end, start, *pieces.drop_columns("piece").column_names)
    # Element i of a path is the best edge into position i; element 0 stands for the empty start.
    origin = F.array(F.col("edges")[0].withField("mark", F.col("edges")[0]["mark"] * 0))
    best_edges = F.aggregate("edges", origin, advance, _backtrack)
    return (
        _explode_candidate_pieces(words, pieces["piece"].to_pylist())
        .join(F.broadcast(words.sparkSession.createDataFrame(pieces)), "piece", "left")
        .filter(F.col("mark").isNotNull() | (end - start == 1))
        .fillna(unknown)
        .groupBy(*words.columns)
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
        .select(
            *words.columns,
            _edges_to_ids(best_edges, vocabulary.first_byte_id).alias("ids")
        )
    )


def _explode_candidate_pieces(words: DataFrame, pieces: list[str]) -> DataFrame:
    """Each row once per candidate ``piece`` of its word, which runs from ``start`` to ``end``."""
    by_ending = defaultdict(lambda: set(_SHORT_LENGTHS))
    for piece in pieces:
        if len(piece) >= _SUFFIX_LENGTH:
            by_ending[piece[-_SUFFIX_LENGTH:]].add(len(piece))
    # Longest first is the order of the fold, so sorting a word's edges finds little to move.
    lengths = pa.array(
        [sorted(own)[::-1] for own in by_ending.values()], pa.list_(pa.int32())
    )
    endings = pa.table(
        {"ending": pa.array(list(by_ending), pa.string()), "lengths": lengths}
    )

    word = F.col("word")
    end = F.col("end")
    length = F.col("length")
    ending = F.when(
        end >= _SUFFIX_LENGTH,
        word.substr(end - _SUFFIX_LENGTH + 1, F.lit(_SUFFIX_LENGTH)),
    )
    return (
        words.filter(F.length(word) > 0)
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn("ending", ending)
        .join(
            F.broadcast(words.sparkSession.createDataFrame(endings)), "ending", "left"
        )
        .withColumn("length", F.explode(F.coalesce("lengths", F.lit(_SHORT_LENGTHS))))
        .filter(length <= end)
        .withColumns(
            {"start": end - length, "piece": word.substr(end - length + 1, length)}
        )
    )


def _select_unigram_edge(path: Column, edge: Column) -> Column:
    """Unigram: the edge that gives the highest sum of scores wins, and the longer one a tie."""
    total = path[edge["start"]]["mark"] + edge["mark"]
    wins = (F.size(path) == edge["end"]) | (total > F.get(path, edge["end"])["mark"])
    extended = F.concat(
        F.slice(path, 1, edge["end"]), F.array(edge.withField("mark", total))
    )
    return F.when(wins, extended).otherwise(path)


def _select_bpe_edge(path: Column, edge: Column) -> Column:
    """BPE: the longest edge wins whose merge the best edge in front of its tail allows."""
    before_tail = F.get(path, edge["end"] - edge["tail"])["mark"]
    allowed = (edge["tail"] == 0) | (
        (before_tail >= edge["low"]) & (before_tail < edge["high"])
    )
    wins = (F.size(path) == edge["end"]) & allowed
    return F.when(wins, F.concat(path, F.array(edge))).otherwise(path)


def _backtrack(path: Column) -> Column:
    """The edges that lead to the last position, in order."""

    def step(taken: Column, edge: Column) -> Column:
        leads_there = edge["end"] == taken[0]["start"]
        return F.when(leads_there, F.concat(F.array(edge), taken)).otherwise(taken)

    backwards = F.reverse(F.slice(path, 2, F.size(path)))
    return F.aggregate(backwards, F.slice(path, -1, 1), step)


def _edges_to_ids(edges: Column, first_byte_id: int) -> Column:
    def of_edge(edge: Column) -> Column:
        digits = F.hex(F.col("word").substr(edge["end"], F.lit(1)))
        pairs = F.regexp_extract_all(digits, F.lit(".."), 0)
        codes = F.transform(
            pairs, lambda pair: F.conv(pair, 16, 10).cast("int") + first_byte_id
        )
        return F.when(edge["id"].isNull(), codes).otherwise(F.array(edge["id"]))

    return F.flatten(F.transform(edges, of_edge))
