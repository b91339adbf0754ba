"""Encode and decode texts with a compiled lexicon of the corpus's frequent words.

Frequent words and their token ids are compiled into a minimal acyclic
transducer: words share beginnings and endings, and the numbers on a word's
path add up to its place in the list of ids.  The automaton is a flat file
that every worker maps into memory.  Words it does not hold are merged by the
tokenizer's own rules, so the ids are always the exact ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.encoding import (TextEncoder, byte_alphabet, read_definition, splits_at_spaces,
                                    tokenizer_path)
from shelfwise.llm.tables import documents, texts

#: Words compiled into the lexicon.
LEXICON_WORDS = 50_000

#: Longest word compiled, in bytes.
LONGEST = 32

#: Characters whose distinct words are looked up together; a worker's memory follows it.
GROUP_CHARS = 500_000

#: Joins unseen words for one call; a word and a token of its own beside a space.
GAP = "\0"


def compile_lexicon(words: Sequence[bytes], ids: Sequence[Sequence[int]]) -> dict[str, np.ndarray]:
    """The transducer of ``words``, which must be sorted, distinct and not empty.

    A state is minimised as soon as no later word can reach it, so memory
    follows the automaton and not the list.  Edges are sorted by state and
    byte; ``skip`` counts the words that come before those behind the edge.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    open_edges: list[list[tuple[int, int]]] = [[]]
    final, last = [False], b""

    def close(depth: int) -> None:
        while len(open_edges) > depth + 1:
            key = (final.pop(), tuple(open_edges.pop()))
            state = known.setdefault(key, len(states))
            if state == len(states):
                states.append(key)
            open_edges[-1].append((last[len(open_edges) - 1], state))

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        last = word
        for _ in word[shared:]:
            open_edges.append([])
            final.append(False)
        final[-1] = True
    close(0)
    states.append((final[0], tuple(open_edges[0])))

    below = []
    keys, target, skip = [], [], []
    for state, (ends, edges) in enumerate(states):  # children come before their parents
        n = int(ends)
        for byte, child in edges:
            keys.append(state * 256 + byte)
            target.append(child)
            skip.append(n)
            n += below[child]
        below.append(n)
    return {"keys": np.array(keys, np.int64), "target": np.array(target, np.int64),
            "skip": np.array(skip, np.int64),
            "final": np.array([s[0] for s in states], np.int64),
            "ends": np.cumsum([0, *map(len, ids)]).astype(np.int64),
            "ids": np.fromiter(chain.from_iterable(ids), np.int64)}


def save_lexicon(parts: dict[str, np.ndarray], path: str) -> None:
    """Write the arrays one after another behind their lengths."""
    with open(path, "wb") as f:
        f.write(np.array([len(a) for a in parts.values()], np.int64).tobytes())
        for a in parts.values():
            f.write(a.tobytes())


class Lexicon:
    """A lexicon file, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        (self.keys, self.target, self.skip, self.final, self.ends,
         self.ids) = np.split(data[6:], np.cumsum(data[:5]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words walk the automaton together."""
        if not words or not len(self.keys):
            return np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(min(lengths.max(), LONGEST))
        letters = np.array([w[:width] for w in words], f"S{width}").view(np.uint8)
        letters = letters.reshape(len(words), width)
        state = np.full(len(words), len(self.final) - 1)
        number = np.zeros(len(words), np.int64)
        alive = (lengths <= width) & (lengths > 0)
        for i in range(width):
            on = np.flatnonzero(alive & (lengths > i))
            key = state[on] * 256 + letters[on, i]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            alive[on] = self.keys[edge] == key
            state[on] = self.target[edge]
            number[on] += self.skip[edge]
        return np.where(alive & (self.final[state] == 1), number, -1)


def cut_at_spaces(text: str) -> list[str]:
    """Cut before every space that a non-space character follows, which the space then leaves."""
    first, *rest = text.split(" ")
    out = [first]
    for p in rest:
        if p and not p[0].isspace():
            out.append(p)
        else:
            out[-1] += " " + p
    return out


class LexiconEncoder:
    """Exact encoding of groups of texts through a lexicon, and decoding."""

    def __init__(self, definition: str, path: str):
        self.encoder = TextEncoder(definition)
        self.lexicon = Lexicon(path)
        self.ids = self.lexicon.ids.astype("<u4").tobytes()
        self.ends = (self.lexicon.ends * 4).tolist()
        byte_of = byte_alphabet()
        vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes_of = {i: bytes(byte_of[c] for c in t) if all(c in byte_of for c in t)
                         else t.encode() for t, i in vocabulary.items()}
        if self.encoder.engine:
            self.gap = self.encoder.engine.encode_ordinary(GAP)[0]

    def word_ids(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of each word with a space before it."""
        raw = [b" " + w.encode() for w in words]
        number = self.lexicon.find(raw)
        ids, ends = self.ids, self.ends
        found = {w: ids[ends[n]:ends[n + 1]] for w, n in zip(words, number.tolist(), strict=True)
                 if n >= 0}
        unseen = [w for w in words if w not in found]
        if unseen:
            merged = self.encoder.engine.encode_to_numpy(GAP.join(" " + w for w in unseen),
                                                         disallowed_special=())
            packed = merged.astype("<u4").tobytes()
            cuts = (np.flatnonzero(merged == self.gap) * 4).tolist()
            found.update((w, packed[a:b]) for w, a, b in zip(
                unseen, [0, *(c + 4 for c in cuts)], [*cuts, len(packed)], strict=True))
        return found

    def encode(self, group: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as the tokenizers library gives them."""
        plain = [GAP not in t and self.encoder.plain(t) for t in group]
        cut = [t.split(" ") if p else [""] for t, p in zip(group, plain, strict=True)]
        words = set(chain.from_iterable(c[1:] for c in cut))
        if any(not w or w[0].isspace() for w in words):
            cut = [cut_at_spaces(t) if p else [""] for t, p in zip(group, plain, strict=True)]
            words = set(chain.from_iterable(c[1:] for c in cut))
        known = self.word_ids(list(words))
        for text, sure, (first, *rest) in zip(group, plain, cut, strict=True):
            if not sure:
                yield self.encoder.encode(text)
                continue
            head = self.encoder.encode(first).astype("<u4").tobytes()
            yield np.frombuffer(b"".join([head, *map(known.__getitem__, rest)]), "<u4")

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def coded(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """``doc_id, ids, decoded`` for a batch of ``doc_id, text``, one group of texts at a time."""
        column, at = batch.column(1), 0
        sizes = pc.utf8_length(column).to_pylist()
        while at < len(sizes):
            end, size = at, 0
            while end < len(sizes) and size < GROUP_CHARS:
                size += sizes[end]
                end += 1
            ids = list(self.encode(column.slice(at, end - at).to_pylist()))
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, end - at),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(ids).astype(np.int32))),
                 pa.array((self.decode(i.tolist()) for i in ids), pa.string(), size=len(ids))],
                names=["doc_id", "ids", "decoded"])
            at = end


def frequent_words(docs: DataFrame, n: int = LEXICON_WORDS) -> list[str]:
    """The ``n`` most frequent space-separated words of all texts, ties by the word.

    The choice affects speed alone: other words are merged exactly.  Each task
    returns its own ``n`` first words, so there are no more tasks than cores.
    """
    words = texts(docs).select(F.explode(F.split("text", " ")).alias("w")).where(
        F.octet_length("w").between(1, LONGEST - 1))
    top = (words.groupBy("w").count().where(~F.col("w").rlike(r"[\s\x00]"))
           .coalesce(docs.sparkSession.sparkContext.defaultParallelism)
           .orderBy(F.desc("count"), "w").limit(n))
    return [r["w"] for r in top.collect()]


def ship_lexicon(docs: DataFrame, definition: str, n: int = LEXICON_WORDS) -> str:
    """Compile the corpus's lexicon and send it to the executors; returns the file's name."""
    encoder = TextEncoder(definition)
    words = sorted({w for w in frequent_words(docs, n) if encoder.plain(w)},
                   key=str.encode) if encoder.engine else []
    parts = compile_lexicon([b" " + w.encode() for w in words],
                            [encoder.encode(" " + w).tolist() for w in words])
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), f"lexicon-{uuid.uuid4().hex}")
    save_lexicon(parts, path)
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None,
                      n_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``.

    ``ids`` are the tokenizer's ids without special tokens added, ``decoded``
    the text they give back.  A null or empty text has no ids and decodes to
    an empty text.  Repeated rows are encoded each; other columns are ignored.
    """
    definition = read_definition(tokenizer or tokenizer_path())
    name = ship_lexicon(docs, definition, n_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = LexiconEncoder(definition, SparkFiles.get(name))
        for batch in batches:
            yield from coder.coded(batch)

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(documents(spark, data_dir))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
