"""A bit filter of the hashes that occur more than once in a corpus.

The filter's size has a fixed limit, so it can be sent to every task however large
the corpus is; for few hashes it is smaller. It never misses a repeated hash. The fuller it gets, the more unique
hashes it lets through; callers compare those exactly afterwards, so that costs
work, not correctness.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.words import mix
from payscope.session import run_once

FILTER_BITS = 28
#: A filter is halved while at most this part of its bits is set.
SPARSE = 1 / 16


def repeated_hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bits of the values of ``h`` whose counts ``n`` add up to two or more.

    ``hashes`` has the columns ``h`` (long) and ``n`` (long, occurrences seen by
    one task).
    """
    return hash_filter(hashes.groupBy("h").agg(F.sum("n").alias("n")).filter("n > 1"), bits)


def hash_filter(repeated: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bits of the values of ``h``; at most ``2 ** bits / 64`` numbers reach the driver."""
    words = (repeated
             .select(F.explode(F.array(*_slots(bits))).alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("mask")))
    table = run_once(words).toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.int64)
    out[table.column("word").to_numpy()] = table.column("mask").to_numpy()
    return _halved(out.view(np.uint64))


def _halved(words: np.ndarray) -> np.ndarray:
    """The smallest filter of the same hashes that isn't crowded. Slots are the
    low bits of a number, so a filter of half the size is the union of both halves."""
    while len(words) > 1024 and np.bitwise_count(words).sum() <= SPARSE * 64 * len(words):
        words = words[:len(words) // 2] | words[len(words) // 2:]
    return words


def _slots(bits: int) -> list:
    """Two independent bit positions of a hash, as columns: of its lower and its upper half."""
    mask = F.lit((1 << bits) - 1)
    return [F.col("h").bitwiseAND(mask), F.shiftrightunsigned("h", 32).bitwiseAND(mask)]


def is_repeated(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur more than once in the corpus."""
    bits = int(len(filter_words)).bit_length() + 5
    found, mask = np.ones(len(hashes), dtype=bool), np.uint64((1 << bits) - 1)
    for slot in (hashes & mask, hashes >> np.uint64(32) & mask):
        found &= (filter_words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and their counts, mixed input allowed to be empty."""
    return np.unique(hashes, return_counts=True) if len(hashes) else (hashes, np.empty(0, np.int64))


__all__ = ["FILTER_BITS", "counted", "is_repeated", "mix", "repeated_hash_filter"]
