"""Words and word windows of whole text columns as 64-bit hashes.

A word is a run of bytes other than ASCII white space. Texts are hashed
straight from Arrow's buffers, about a megabyte at a time, so one long document
costs memory in proportion to its own length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[_SPACE] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


class Words(NamedTuple):
    """Words of several texts: text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; tables grow as needed, and those
    beyond chunk size are not kept."""
    if n > 2 * CHUNK_BYTES:
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    if n > len(_POWERS.get("up", ())):
        size = 1 << (n - 1).bit_length()
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _POWERS["up"], _POWERS["down"]


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``max_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    before = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(before // max_bytes)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(a, b - a)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, nulls as empty texts, and each text's bounds."""
    flat = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = flat.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[flat.offset:flat.offset + len(flat) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hashed_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word; ``fold_case`` reads A-Z as a-z."""
    raw, bounds = _bytes_of(texts)
    if not len(raw):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~_SPACE[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return Words(np.empty(0, np.uint64), np.zeros(len(bounds), np.int64))
    up, down = _power_tables(len(raw))
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[raw]
    values *= up[:len(raw)]
    return Words(mix(np.add.reduceat(values, at) * down[at]), np.searchsorted(at, bounds))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k:k + n]
    return mix(out)


class Runs(NamedTuple):
    """Runs of wanted bytes: their hashes, first bytes, and each text's bounds among them."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    raw: np.ndarray


def run_values(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """A value for every byte, 0 for the bytes that end a run."""
    values = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


def hashed_runs(texts: pa.Array, values: np.ndarray) -> Runs:
    """Hash every run of bytes that have a value (see ``run_values``)."""
    raw, bounds = _bytes_of(texts)
    inside = values[raw] != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return Runs(np.empty(0, np.uint64), at, np.zeros(len(bounds), np.int64), raw)
    up, down = _power_tables(len(raw))
    return Runs(mix(np.add.reduceat(values[raw] * up[:len(raw)], at) * down[at]), at, np.searchsorted(at, bounds), raw)
