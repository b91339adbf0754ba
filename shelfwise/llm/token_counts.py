"""Count the tokens of documents of any length with bounded memory.

Short texts are encoded whole.  A huge text is encoded in overlapping chunks
with offsets, and neighbouring chunks are spliced where both start a word at
the same place.  That place is proven stable: the words after it depend only
on the text after it, and the left chunk saw enough text beyond it to be sure
of every word before it.  Where an overlap holds no such place, as inside one
enormous word, the left chunk is read again with twice the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.encoding import (TextEncoder, read_definition, splits_at_spaces,
                                    tokenizer_path)
from shelfwise.llm.tables import documents, texts

#: Texts above this many characters are encoded in chunks of that length.
CHUNK_CHARS = 65_536

#: Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 512


def word_starts(encoding) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of an encoded chunk starts: its character and its token."""
    words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    tokens = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    offsets = encoding.offsets
    return np.array([offsets[t][0] for t in tokens], np.int64), tokens


def splice(left: tuple[np.ndarray, np.ndarray], left_at: int, left_end: int,
           right: tuple[np.ndarray, np.ndarray], right_at: int, margin: int
           ) -> tuple[int, int, int] | None:
    """The first place where both chunks provably start a word.

    Returns its character in the whole text and its token in either chunk.
    The last word of the left chunk may be cut short, and a special string may
    be cut at either edge, so places within ``margin`` of an edge do not count.
    """
    a, b = left[0] + left_at, right[0] + right_at
    sure = a[:-1][a[:-1] <= left_end - margin]
    common = np.intersect1d(sure, b[b >= right_at + margin], assume_unique=True)
    if not len(common):
        return None
    place = int(common[0])
    return (place, int(left[1][np.searchsorted(a, place)]),
            int(right[1][np.searchsorted(b, place)]))


class ChunkCounter:
    """Token counts of whole texts, the huge ones chunk by chunk."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from tokenizers import processors

        self.encoder = TextEncoder(definition)
        self.chunk, self.overlap = chunk, min(overlap, chunk // 2)
        self.can_splice = splits_at_spaces(definition)
        self.margin = max([4, *map(len, self.encoder.special)])
        if self.can_splice:
            # only offsets change: words keep their leading space in them
            self.encoder.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.can_splice:
            return len(self.encoder.encode(text))
        return self.count_spliced(text)

    def _encode(self, text: str):
        e = self.encoder.tokenizer.encode(text, add_special_tokens=False)
        return word_starts(e), len(e.ids)

    def count_spliced(self, text: str) -> int:
        total, start, length = 0, 0, self.chunk
        end = min(len(text), start + length)
        words, tokens = self._encode(text[start:end])
        skip = 0  # tokens at the chunk's head that the previous chunk has counted
        while end < len(text):
            next_start = end - self.overlap
            next_end = min(len(text), next_start + self.chunk)
            next_words, next_tokens = self._encode(text[next_start:next_end])
            met = splice(words, start, end, next_words, next_start, self.margin)
            if met is None or met[1] < skip:
                length *= 2
                end = min(len(text), start + length)
                words, tokens = self._encode(text[start:end])
                continue
            total += met[1] - skip
            start, end, length = next_start, next_end, self.chunk
            words, tokens, skip = next_words, next_tokens, met[2]
        return total + tokens - skip


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024,
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null or empty text has no bytes and no tokens.  Repeated rows are
    counted each; null ids stay; other columns are ignored.  No rows are
    shuffled, so a lost task is simply run again.
    """
    definition = read_definition(tokenizer or tokenizer_path())

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = ChunkCounter(definition, chunk, overlap)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    counted = texts(docs).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                 n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds 1,024 tokens."""
    return count_tokens(documents(spark, data_dir))
