"""NumPy helpers for text and groups inside Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_WITH_BLANKS = re.compile(r" +[^ ]*|[^ ]+")


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes of text, one row at least."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def map_texts(texts: pa.Array, function: Callable[[list[str]], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``function`` to the texts slice by slice; a null text is passed as ``""``."""
    filled = pc.fill_null(texts, "")
    parts = [function(filled[a:b].to_pylist()) for a, b in text_slices(filled)]
    return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``[start, start + length)``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value (one-to-one)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def blank_words(text: str) -> list[str]:
    """The text with one more blank in front, cut before each run of blanks; the first blank of each part is left out."""
    if not text:
        return []
    if "  " not in text and text[-1] != " " and text[0] != " ":
        return text.split(" ")
    return [w[1:] for w in _WITH_BLANKS.findall(" " + text)]
