"""Token files: documents as entropy-coded token ids that decode in parallel.

A token file is a folder with two Parquet tables.  ``frequencies`` holds one
shared frequency table for the whole corpus.  ``blocks`` holds about a million
ids a row, coded by a range asymmetric numeral system: the ids are dealt to
interleaved lanes whose states advance together.  Every ``CHECK_STEPS`` steps
the states are kept as a checkpoint with a checksum, so any stretch of a block
can be decoded and verified alone.  Documents stand in ascending id order and
never straddle blocks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.encoding import TextEncoder, read_definition, tokenizer_path
from shelfwise.llm.tables import documents, stored, texts
from shelfwise.session import checkpoint_dir

#: Ids after which a block is closed.
BLOCK_IDS = 1 << 20

#: States that advance together.
LANES = 1024

#: Steps between checkpoints.
CHECK_STEPS = 256

#: Frequencies add up to this power of two.
SCALE_BITS = 20

#: States stay at or above this; below it, 32 more bits are read.
LOW = np.uint64(1 << 31)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies in proportion to ``counts`` that add up to ``2 ** SCALE_BITS``.

    Every id that occurs gets at least 1.
    """
    total, scale = counts.sum(), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.uint64)
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * (scale / total))), 0)
    order = np.argsort(-scaled, kind="stable")
    excess = int(scaled.sum()) - scale
    if excess < 0:
        scaled[order[0]] -= excess
    for i in order:
        if excess <= 0:
            break
        cut = min(excess, int(scaled[i]) - 1, int(scaled[i]) // 2 + 1)
        scaled[i] -= cut
        excess -= cut
    return scaled.astype(np.uint64)


class Coder:
    """Encode and decode blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.freq)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(self.freq), dtype=np.uint32),
                                self.freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> dict:
        """The block's ``words``, and the ``states``, ``positions`` and ``checks`` of its checkpoints."""
        lanes = min(LANES, max(1, len(ids)))
        state = np.full(lanes, LOW, np.uint64)
        steps = -(-len(ids) // lanes)
        freq, start = self.freq[ids], self.start[ids]
        limit = freq << np.uint64(63 - SCALE_BITS)
        shift, bits = np.uint64(32), np.uint64(SCALE_BITS)
        words, kept = [], []
        for s in range(steps - 1, -1, -1):
            at = slice(s * lanes, (s + 1) * lanes)
            f = freq[at]
            x = state[:len(f)]
            full = x >= limit[at]
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> shift, x)
            q = x // f
            state[:len(f)] = (q << bits) + (x - q * f) + start[at]
            if s % CHECK_STEPS == 0:
                kept.append(state.copy())
        words.reverse()
        before = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        span = CHECK_STEPS * lanes
        return {"words": np.concatenate([np.empty(0, np.uint32), *words]).tobytes(),
                "states": b"".join(k.tobytes() for k in reversed(kept)),
                "positions": before[:-1][::CHECK_STEPS].tolist(),
                "checks": [zlib.crc32(ids[i:i + span].astype("<u4").tobytes())
                           for i in range(0, len(ids), span)]}

    def decode(self, n_ids: int, words: bytes, states: bytes, positions: list[int],
               checks: list[int], first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids between checkpoints ``first`` and ``last``; raises if a checksum differs."""
        lanes = min(LANES, max(1, n_ids))
        span = CHECK_STEPS * lanes
        last = len(positions) if last is None else last
        out = np.empty(min(n_ids, last * span) - first * span, np.uint32)
        if not len(out):
            return out
        stream, at = np.frombuffer(words, np.uint32), positions[first]
        state = np.frombuffer(states, np.uint64).reshape(-1, lanes)[first].copy()
        mask, shift, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(32), np.uint64(SCALE_BITS)
        for i in range(0, len(out), lanes):
            x = state[:len(out) - i]
            slot = x & mask
            ids = self.symbol[slot]
            x = self.freq[ids] * (x >> bits) + slot - self.start[ids]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << shift) | stream[at:at + len(short)]
            at += len(short)
            state[:len(x)] = x
            out[i:i + lanes] = ids
        for k, i in enumerate(range(0, len(out), span), first):
            if zlib.crc32(out[i:i + span].astype("<u4").tobytes()) != checks[k]:
                raise ValueError(f"checksum of stretch {k} differs: the block is damaged")
        return out


def token_blocks(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Whole documents as ids in ascending ``doc_id`` order, about a million ids a row.

    ``seen`` and ``times`` count the row's ids.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(definition), np.array([end_id], np.uint32)
        part, before, docs_in, ids_in = TaskContext.get().partitionId(), 0, [], []

        def block():
            ids = np.concatenate(ids_in)
            times = np.bincount(ids)
            seen = np.flatnonzero(times)
            return pa.RecordBatch.from_pydict({
                "seen": [seen], "times": [times[seen]],
                "part": [part], "before": [before], "n_ids": [len(ids)], "doc_ids": [docs_in],
                "lengths": [[len(i) for i in ids_in]], "ids": [ids.astype("<u4").tobytes()]})

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs_in.append(doc_id)
                ids_in.append(np.concatenate([encoder.encode(text.as_py()), end]))
                size += len(ids_in[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    before, size, docs_in, ids_in = before + size, 0, [], []
        if docs_in:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    return (texts(docs).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "seen array<long>, times array<long>, part long, before long, n_ids long, "
              "doc_ids array<long>, lengths array<long>, ids binary"))


def id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs; one row per id of the vocabulary reaches the driver."""
    rows = (blocks.select(F.inline(F.arrays_zip("seen", "times")))
            .groupBy("seen").agg(F.sum("times")).collect())
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_files(docs: DataFrame, path: str, end_id: int,
                      tokenizer: str | None = None) -> None:
    """Write ``docs`` as token files to the new folder ``path``.

    A null text is the empty one, which leaves only the end id; repeated ids
    stand next to each other; other columns are not stored.  Texts are encoded
    once: the ids wait in the shared checkpoint folder for the frequency table.
    """
    spark = docs.sparkSession
    blocks = stored(token_blocks(docs, read_definition(tokenizer or tokenizer_path()), end_id))
    frequencies = scaled_frequencies(id_counts(blocks))
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies)],
                          "id int, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                ids = np.frombuffer(one.column("ids")[0].as_buffer(), "<u4")
                coded = coder.encode(ids)
                yield pa.RecordBatch.from_arrays(
                    [*(one.column(c) for c in ("first_id", "n_ids", "doc_ids", "lengths")),
                     *(pa.array([coded[c]], kind) for c, kind in CODED)],
                    names=["first_id", "n_ids", "doc_ids", "lengths", *(c for c, _ in CODED)])

    # one row per partition, so the running sum and the broadcast stay small
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = parts.select("part", before.alias("offset"))
    (blocks.join(F.broadcast(starts), "part")
     .select((F.col("offset") + F.col("before")).alias("first_id"),
             "n_ids", "doc_ids", "lengths", "ids")
     .mapInArrow(encode, "first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
                         "words binary, states binary, positions array<long>, checks array<long>")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


CODED = (("words", pa.binary()), ("states", pa.binary()),
         ("positions", pa.list_(pa.int64())), ("checks", pa.list_(pa.int64())))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document: its first id's place and its packed ids."""
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    frequencies = np.array([r["frequency"] for r in rows], np.uint64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for b in range(len(batch)):
                first, n, docs_in, lengths, *coded = (c[b] for c in batch.columns)
                ids = coder.decode(n.as_py(), *(c.as_py() for c in coded)).astype("<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                packed = [i.tobytes() for i in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [docs_in.values, pa.array(first.as_py() + ends - lengths.values.to_numpy()),
                     pa.array(packed, pa.binary())], names=["doc_id", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").select(
        "first_id", "n_ids", "doc_ids", "lengths", *(c for c, _ in CODED)).mapInArrow(
            decode, "doc_id long, start long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each one's ids."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, data_dir), path, end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
