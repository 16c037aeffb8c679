"""Counts that describe a text: words, symbols, case, lines and repetition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from payscope.llm.words import hashed_words, text_chunks, window_hashes

REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_digits", "n_marks", "n_lines", "n_dup_lines",
          "n_repeat_words", "n_distinct_words")

_SPACE, _INSIDE, _SYMBOL, _UPPER, _DIGIT, _MARK, _OTHER = range(7)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[33:127] = [
    _SYMBOL if chr(i) in "#*$%&|<>" else _UPPER if chr(i).isupper() else _DIGIT if chr(i).isdigit()
    else _OTHER if chr(i).islower() else _MARK for i in range(33, 127)]
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[0x80:0xC0] = _INSIDE  # later bytes of a character


def repeated_words(words: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``size`` words that the text holds twice or more."""
    runs = window_hashes(words, size)
    if len(runs) < 2:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text and the hashes of its words."""
    kinds = np.bincount(_KINDS[np.frombuffer(text, dtype=np.uint8)], minlength=7)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), int(kinds[_SYMBOL:].sum()), int(kinds[_SYMBOL]), int(kinds[_UPPER]), int(kinds[_DIGIT]),
            int(kinds[_MARK]), len(lines), len(lines) - len(set(lines)), repeated_words(words), len(np.unique(words)))


def text_statistics(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep``, then every count of ``COUNTS``; a null text counts as empty."""
    keep = [c for c in keep if c not in COUNTS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch):
                words = hashed_words(part.column("text"))
                rows = [text_counts((t.as_py() or "").encode(), words.hashes[a:b])
                        for t, a, b in zip(part.column("text"), words.bounds, words.bounds[1:])]
                yield pa.record_batch([*(part.column(c) for c in keep), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                      names=[*keep, *COUNTS])

    schema = T.StructType([docs.schema[c] for c in keep])
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, schema)
