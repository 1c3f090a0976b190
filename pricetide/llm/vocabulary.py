"""Lookup tables for a SentencePiece model: pieces, their decoded bytes and safe split points."""

import bisect
import itertools
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

_SPACE_MARK = "▁"

# Any normalisation rule or whitespace trimming changes this text.
_NORMALISATION_PROBE = " Aﬁ  Ａe\u0301\0\t"


@dataclass(frozen=True)
class Vocabulary:
    """Model data for encoding and decoding. Pieces use plain spaces instead of the space marker.

    Attributes:
        content: The serialised model.
        by_merges: True for a BPE model, False for a unigram model.
        pieces: Table of ``piece``, ``id`` and ``mark``. For a unigram model, ``mark`` is the
            piece's score; for BPE, see `_build_merge_table`.
        surfaces: The bytes that each id decodes to.
        first_byte_id: The id of byte 0; the other 255 byte ids follow consecutively.
        cuts: ``cuts[a, b]`` is true if byte ``b`` starts a character and never follows ``a`` in a
            piece. Text can be split at these boundaries into words that encode independently.
    """

    content: bytes
    by_merges: bool
    pieces: pa.Table
    surfaces: pa.Array
    first_byte_id: int
    cuts: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a BPE or unigram model with byte fallback and no normalisation beyond a leading space.

    Raises:
        ValueError: The model normalises text or lacks byte fallback, so encoding would be lossy.
    """
    model_bytes = Path(path).read_bytes()
    model = load_model(model_bytes)
    first_byte_id = model.piece_to_id("<0x00>")
    if applies_normalisation(model):
        raise ValueError(f"{path} normalises text, which is not supported")
    if not has_byte_fallback(model):
        raise ValueError(f"{path} has no byte fallback")

    ids, scores, surfaces = {}, {}, []
    for piece_id in range(model.vocab_size()):
        if model.is_byte(piece_id):
            surfaces.append(bytes([piece_id - first_byte_id]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            ids[piece], scores[piece] = piece_id, model.get_score(piece_id)
            surfaces.append(piece.encode())

    boundaries = piece_boundaries(ids)
    is_bpe = not _is_unigram_model(model)
    rows = (
        _build_merge_table(scores)
        if is_bpe
        else [{"piece": p, "mark": scores[p]} for p in ids]
    )
    pieces = pa.Table.from_pylist(
        [{"id": ids.get(row["piece"]), **row} for row in rows]
    )
    downcast_fields = [
        f.with_type(pa.int32()) if f.type == pa.int64() else f for f in pieces.schema
    ]
    pieces = pieces.cast(pa.schema(downcast_fields))
    return Vocabulary(
        model_bytes, is_bpe, pieces, pa.array(surfaces), first_byte_id, boundaries
    )


def load_model(model_bytes: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes)


def applies_normalisation(model) -> bool:
    """Return whether the model normalises text beyond adding a leading space."""
    return model.normalize(_NORMALISATION_PROBE) != f" {_NORMALISATION_PROBE}".replace(
        " ", _SPACE_MARK
    )


def has_byte_fallback(model) -> bool:
    return model.is_byte(model.piece_to_id("<0x00>"))


def piece_boundaries(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of byte pairs ``a, b`` that occur in no piece and where ``b`` starts a character."""
    boundaries = np.ones((256, 256), bool)
    boundaries[:, 0x80:0xC0] = False
    for first, second in {
        pair for piece in pieces for pair in itertools.pairwise(piece.encode())
    }:
        boundaries[first, second] = False
    return boundaries


def _is_unigram_model(model) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _build_merge_table(scores: dict[str, float]) -> list[dict]:
    """Encode the BPE merge order as a range check on two adjacent lattice edges.

    Each piece is formed by a final merge of a head and a tail. That merge applies if and only if
    the text before the tail, encoded on its own, still ends with the head when the merge is reached:
    its last piece is either the head or absorbs the head in a later merge. Pieces are arranged in
    a tree as children of their tail, latest merges first, and ``mark`` is the preorder index. The
    preceding pieces that allow a merge are then those with ``low <= mark < high``.
    """
    merges = {
        piece: _find_last_merge(piece, scores) for piece in scores if len(piece) > 1
    }
    merges = {piece: parts for piece, parts in merges.items() if parts}
    children = defaultdict(list)
    for piece in sorted(merges, key=scores.get):
        children[merges[piece][1]].append(piece)

    preorder, subtree_ends = {}, {}

    def visit(piece: str) -> None:
        preorder[piece] = len(preorder)
        for child in children[piece]:
            visit(child)
        subtree_ends[piece] = len(preorder)

    for char in sorted(set("".join(scores))):
        visit(char)

    def merge_condition(piece: str) -> dict:
        if piece not in merges:
            return {"tail": 0, "low": 0, "high": 0}
        head, tail = merges[piece]
        competing_merges = children[head]
        cutoff = bisect.bisect_left(competing_merges, scores[piece], key=scores.get)
        high = (
            preorder[competing_merges[cutoff]]
            if cutoff < len(competing_merges)
            else subtree_ends[head]
        )
        return {"tail": len(tail), "low": preorder[head], "high": high}

    return [
        {"piece": piece, "mark": index, **merge_condition(piece)}
        for piece, index in preorder.items()
    ]


def _find_last_merge(piece: str, scores: dict[str, float]) -> list[str] | None:
    """Return the two pieces whose merge forms ``piece``, or None if it is unreachable by merging."""
    parts = list(piece)
    while len(parts) > 2:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in itertools.pairwise(parts)
        ]
        best = pair_scores.index(max(pair_scores))
        if pair_scores[best] == -np.inf:
            return None
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts
