"""Pack documents into training sequences of one length by harmonic classes.

A class holds pieces of ``capacity // k`` tokens, of which exactly ``k`` fill a
sequence.  Every document is cut into the fewest pieces of such lengths, so a
piece's place never depends on the others' lengths, and each task fills its own
sequences without hearing from the rest.  What a task has left in part-filled
sequences at its end is laid end to end and cut anew, the very last stretch at
powers of two, so hardly any token of padding is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.encoding import read_definition, tokenizer_path
from shelfwise.llm.tables import documents, texts
from shelfwise.llm.word_encoding import WordEncoder

#: Sequences handed on at a time.
BATCH = 512

#: doc_id, tokens of the document, tokens of it before the piece, the piece's packed ids
Piece = tuple[object, int, int, bytes]


def first_pieces(capacity: int) -> list[int]:
    """For every length up to ``capacity``, the first piece of its best cut.

    The best cut has the fewest pieces, then the least padding in their classes.
    """
    sizes = np.unique(capacity // np.arange(1, capacity + 1))
    price = 1 + (capacity % sizes) / (capacity * 4.0)
    cost, first = np.zeros(capacity + 1), [0] * (capacity + 1)
    for length in range(1, capacity + 1):
        usable = np.searchsorted(sizes, length, "right")
        total = cost[length - sizes[:usable]] + price[:usable]
        best = usable - 1 - int(np.argmin(total[::-1]))
        cost[length], first[length] = total[best], int(sizes[best])
    return first


def rest_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the sequences that take a task's last ``total`` tokens without padding."""
    full, last = divmod(total, capacity)
    return [capacity] * full + [1 << b for b in range(last.bit_length() - 1, -1, -1) if last >> b & 1]


def recut(pieces: list[Piece], lengths: list[int]) -> Iterator[list[Piece]]:
    """``pieces`` end to end, cut wherever a sequence of the given lengths is full."""
    waiting = iter(pieces)
    piece = None
    for length in lengths:
        sequence, room = [], length * 4
        while room:
            doc_id, tokens, start, ids = piece or next(waiting)
            sequence.append((doc_id, tokens, start, ids[:room]))
            piece = (doc_id, tokens, start + room // 4, ids[room:]) if len(ids) > room else None
            room -= min(room, len(ids))
        yield sequence


def fill(encoded: Iterator[tuple[object, bytes]], capacity: int,
         first: list[int]) -> Iterator[list[Piece]]:
    """Sequences of pieces from documents of packed ids; at most one per class is open."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for doc_id, ids in encoded:
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            size = first[min(tokens - start, capacity)]
            pieces = open_bins[size]
            pieces.append((doc_id, tokens, start, ids[start * 4:(start + size) * 4]))
            start += size
            if len(pieces) == capacity // size:
                yield open_bins.pop(size)
    rest = [p for size in sorted(open_bins, reverse=True) for p in open_bins[size]]
    yield from recut(rest, rest_lengths(sum(len(p[3]) for p in rest) // 4, capacity))


def packed_sequences(docs: DataFrame, capacity: int, end_id: int,
                     tokenizer: str | None = None) -> DataFrame:
    """``docs`` as sequences of at most ``capacity`` ids, one row each.

    Returns ``sequence_id``, ``ids`` (unsigned 32-bit, little-endian) and
    ``pieces``: for each stretch of a document its ``doc_id``, ``doc_tokens``
    (with the end id), ``start`` in the document, ``place`` in the sequence and
    ``length``.  Every id of every document lies in exactly one piece.  A null
    text is the empty one, which leaves the end id alone; repeated rows are
    packed each; other columns don't matter; an empty table gives no sequence.
    """
    definition = read_definition(tokenizer or tokenizer_path("word_bpe_49k.json"))
    first = first_pieces(capacity)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(definition), np.array([end_id], "<u4").tobytes()
        number, doc_type = TaskContext.get().partitionId() << 33, pa.null()

        def encoded():
            nonlocal doc_type
            for batch in batches:
                doc_type = batch.column(0).type
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield doc_id.as_py(), encoder.encode(text.as_py()) + end

        def batch_of(sequences: list[list[Piece]]) -> pa.RecordBatch:
            pieces = [p for s in sequences for p in s]
            bounds = np.cumsum([0, *map(len, sequences)])
            length = np.array([len(p[3]) // 4 for p in pieces])
            before = np.cumsum(length) - length
            place = before - np.repeat(before[bounds[:-1]], np.diff(bounds))
            columns = {"doc_id": pa.array([p[0] for p in pieces], doc_type),
                       "doc_tokens": pa.array([p[1] for p in pieces], pa.int64()),
                       "start": pa.array([p[2] for p in pieces], pa.int64()),
                       "place": pa.array(place), "length": pa.array(length)}
            return pa.RecordBatch.from_arrays(
                [pa.array(range(number, number + len(sequences)), pa.int64()),
                 pa.array([b"".join(p[3] for p in s) for s in sequences], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                     list(columns.values()), list(columns)))],
                names=["sequence_id", "ids", "pieces"])

        ready = []
        for sequence in fill(encoded(), capacity, first):
            ready.append(sequence)
            if len(ready) == BATCH:
                yield batch_of(ready)
                number, ready = number + BATCH, []
        if ready:
            yield batch_of(ready)

    return texts(docs).mapInArrow(
        pack, f"sequence_id long, ids binary, pieces array<struct<doc_id: {kind}, "
              "doc_tokens: long, start: long, place: long, length: long>>")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every stretch of every document lies in sequences of 2,048 tokens."""
    sequences = packed_sequences(documents(spark, data_dir), capacity=2048, end_id=1)

    def described(piece):
        ids = F.substring(F.col("ids"), (piece["place"] * 4 + 1).cast("int"),
                          (piece["length"] * 4).cast("int"))
        return F.struct(piece["doc_id"].alias("doc_id"), piece["start"].alias("start"),
                        piece["length"].alias("length"), F.crc32(ids).alias("ids_crc32"),
                        piece["doc_tokens"].alias("doc_tokens"), piece["place"].alias("offset"))

    return (sequences.select("sequence_id", F.inline(F.transform("pieces", described)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))
