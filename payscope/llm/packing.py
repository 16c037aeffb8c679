"""Pack tokenized documents into training sequences of a fixed length.

Each task keeps a fixed number of open sequences and one bit set with a bit for
every amount of free space among them. A piece goes where it leaves the least
space; the lowest fitting bit finds that place. When nothing fits and no more
sequences may be open, the fullest closes. Tasks pack on their own, so nothing
is shuffled and a lost task only repeats its own share.

Words are tokenized once and remembered, as this tokenizer never joins text
across white space. It also parts signs from letters, so a word is remembered
without the signs after it.

Defined results: a null text counts as empty and gives one end token; only
documents longer than a sequence are cut; repeated rows are packed like others.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.words import text_chunks
from payscope.sources.tables import read_table

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 512
END_TOKEN = 0
VOCABULARY = "word_bpe_49k.json"
#: Signs at the end of a word, after an ASCII letter or digit. The tokenizer parts them
#: from it. Not among them: apostrophes, which may join letters, and the ends of special tokens.
_ENDING_SIGNS = re.compile(rb"[!-&(-/:-=?@[-`{-~](?<=[0-9A-Za-z].)[!-&(-/:-=?@[-`{-~]*(?=\s|\Z)")
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 800_000, 48
_LOADED: dict[int, "WordTokenizer"] = {}


class WordTokenizer:
    """Token ids of whole texts, as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._is_last = np.zeros(1 + max(vocabulary.values()), dtype=bool)
        self._is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    @classmethod
    def load(cls, definition: str) -> "WordTokenizer":
        """One per process, as loading takes longer than a small task."""
        key = hash(definition)
        if key not in _LOADED:
            _LOADED[key] = cls(definition)
        return _LOADED[key]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of single words. A call per word would cost more than the
        encoding, so words of letters go in as one text: each is one unit for the
        tokenizer, and its last token tells where it ends. Others go in alone."""
        letters = [w for w in words if w.decode().lower().isalpha()]
        ids = self._ids([b" ".join(letters).decode()])[0]
        ends = (4 * np.flatnonzero(self._is_last[ids]) + 4).tolist()
        found = {}
        if len(ends) == len(letters):  # else the vocabulary doesn't mark ends, or takes some letter for a sign
            data = ids.tobytes()
            found = {w: data[i:j] for w, i, j in zip(letters, [0, *ends], ends)}
        rest = [w for w in words if w not in found]
        return found | {w: x.tobytes() for w, x in zip(rest, self._ids([w.decode() for w in rest]))}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_ENDING_SIGNS.sub(rb" \g<0>", t.encode()).split() for t in texts]
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        new = list(set().union(*split).difference(self._known))
        self._known.update(self._encoded(new))
        texts = [b"".join(map(self._known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _REMEMBERED_BYTES:
                del self._known[word]
        return texts


class BestFit:
    """Places pieces into open sequences, each where the least space is left."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES, first: int = 0):
        self.size, self.most_open, self.next = size, most_open, first
        self.free = 0  # bit f: some open sequence has f free places
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = 0

    def _take(self, fits: int) -> tuple[int, int]:
        """Remove and return the sequence with the least free space among ``fits``."""
        space = (fits & -fits).bit_length() - 1
        sequence = self.by_free[space].pop()
        if not self.by_free[space]:
            self.free ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece."""
        fits = self.free >> length << length
        if fits:
            sequence, space = self._take(fits)
        else:
            if self.open == self.most_open:
                self._take(self.free)
            sequence, space, self.next = self.next, self.size, self.next + 1
        if space > length:
            self.by_free[space - length].append(sequence)
            self.free |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece``, ``start`` in the
    document, ``length``, ``ids`` (little-endian 32-bit), and its place in
    ``sequence_id`` from ``offset`` on. ``vocabulary`` is a tokenizer file."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_token], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        tokenizer = WordTokenizer.load(definition.value)
        sequences = BestFit(size, first=TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in text_chunks(batch):
                texts = tokenizer.encode([t.as_py() or "" for t in part.column("text")])
                rows = [(doc_id, at // size, at, ids[4 * at:4 * (at + size)])
                        for doc_id, ids in zip(part.column("doc_id").to_pylist(), (t + end for t in texts))
                        for at in range(0, len(ids) // 4, size)]
                rows.sort(key=lambda r: -len(r[3]))
                places = [sequences.place(len(r[3]) // 4) for r in rows]
                yield pa.record_batch(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                     pa.array([r[2] for r in rows], pa.int64()), pa.array([len(r[3]) // 4 for r in rows], pa.int64()),
                     pa.array([r[3] for r in rows], pa.binary()), pa.array([p[0] for p in places], pa.int64()),
                     pa.array([p[1] for p in places], pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(docs, vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole corpus, packed into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, sf_dir, "documents"))
