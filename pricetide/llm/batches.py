"""Process Arrow string arrays in slices of bounded size."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 * 2**20


class TextSegments(NamedTuple):
    """Text segments, such as words, dictionary-encoded so that each is processed once per slice.

    Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the values for each text, given one integer per distinct segment."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.bounds])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``codes`` to the indices of the texts that contain them."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from 64 MB to `SLICE_BYTES`, unless it is already configured.

    The setting is read at execution time, so it must stay set after the plan is built.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, SLICE_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to start offsets, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of similar total size, each exceeding ``limit`` by at most one row."""
    offsets = sizes_to_offsets(sizes)
    num_slices = max(1, -(-int(offsets[-1]) // limit))
    split_points = np.searchsorted(
        offsets, np.arange(1, num_slices) * (offsets[-1] / num_slices)
    )
    bounds = np.unique([0, *split_points, len(sizes)]).tolist()
    return itertools.starmap(slice, itertools.pairwise(bounds))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply `balanced_slices` to the UTF-8 byte lengths of the texts."""
    return balanced_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_boundaries(texts: pa.Array, is_boundary: np.ndarray) -> TextSegments:
    """Split texts between adjacent bytes ``a, b`` wherever ``is_boundary[a, b]`` is true."""
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_boundary.take((data[:-1].astype(np.uint16) << 8) | data[1:])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    buffers = pa.py_buffer(starts), pa.py_buffer(data)
    encoded = pa.LargeStringArray.from_buffers(
        len(starts) - 1, *buffers
    ).dictionary_encode()
    return TextSegments(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_on_whitespace(texts: pa.Array) -> TextSegments:
    """Split texts into whitespace-delimited tokens, treating nulls as empty."""
    token_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    bounds = sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return TextSegments(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def concat_chunks(chunks: list[pa.Array], dtype: pa.DataType) -> pa.Array:
    """Concatenate per-slice results into one array, which is empty if there are no chunks."""
    return pa.chunked_array(
        [chunk.cast(dtype) for chunk in chunks], dtype
    ).combine_chunks()
