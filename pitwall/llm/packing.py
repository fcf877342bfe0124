"""Pack documents into training sequences of one length with next to no padding.

Each partition keeps a fixed number of open sequences. A document's ids go to the open sequence
that they fill best. Where none has room, the fullest one is topped up with the first of these
ids and leaves, so that no closed sequence needs padding. What is still open at the end of the
partitions is joined, a few partitions at a time, and the last ids of each such batch go to
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 64
END_ID = 1
#: Partitions whose open sequences are joined in one task.
JOINED_PARTITIONS = 16
PIECE = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, length bigint, ids binary"
_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "doc_tokens", "sequence_id", "offset", "length")]
    + [("ids", pa.binary()), ("open", pa.bool_())]
)
ID_BYTES = 4


class OpenSequences:
    """The open sequences of one partition; ``closed`` gathers the pieces of those that left."""

    def __init__(self, first_id: int, tokens: int, most: int) -> None:
        self.tokens, self.most, self.next_id = tokens, most, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence), in order
        self.pieces: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def _put(self, sequence: int, free: int, piece: tuple[int, int, int, bytes]) -> int:
        doc_id, start, doc_tokens, ids = piece
        length = len(ids) // ID_BYTES
        held = self.pieces.setdefault(sequence, [])
        held.append((doc_id, start, doc_tokens, sequence, self.tokens - free, length, ids, False))
        if free == length:
            self.closed += self.pieces.pop(sequence)
        return free - length

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def add(self, doc_id: int, start: int, doc_tokens: int, ids: bytes) -> None:
        """Place some consecutive ids of a document."""
        at, end = 0, len(ids)
        while at < end:
            length = (end - at) // ID_BYTES
            fits = bisect_left(self.room, (length, -1))
            if length >= self.tokens:
                sequence, free = self._new(), self.tokens
            elif fits < len(self.room):
                free, sequence = self.room.pop(fits)
            elif len(self.room) < self.most:
                sequence, free = self._new(), self.tokens
            else:
                free, sequence = self.room.pop(0)
            cut = min(end, at + free * ID_BYTES)
            left = self._put(sequence, free, (doc_id, start + at // ID_BYTES, doc_tokens, ids[at:cut]))
            if left:
                insort(self.room, (left, sequence))
            at = cut

    def take(self) -> pa.RecordBatch:
        """The pieces of the sequences that were closed since the last call."""
        rows, self.closed = self.closed, []
        return _batch(rows)

    def rest(self) -> pa.RecordBatch:
        """The pieces of all sequences that are still open."""
        return _batch([(*piece[:-1], True) for pieces in self.pieces.values() for piece in pieces])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in _ARROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, _ARROW, strict=True)], schema=_ARROW
    )


def _pack(tokenizer: str, tokens: int, most: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, END_ID.to_bytes(ID_BYTES, "little")
        sequences = OpenSequences(TaskContext.get().partitionId() << 32, tokens, most)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = encode(text or "") + end
                    sequences.add(doc_id, 0, len(ids) // ID_BYTES, ids)
                yield sequences.take()
        yield sequences.rest()

    return pack


def _join(tokens: int) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = 1 << 62 | TaskContext.get().partitionId() << 32
        sequences = OpenSequences(first, tokens, 1)
        for batch in batches:
            for row in batch.to_pylist():
                sequences.add(row["doc_id"], row["start"], row["doc_tokens"], row["ids"])
            yield sequences.take()
        pieces = [piece for held in sequences.pieces.values() for piece in held]
        left, next_id = sum(piece[5] for piece in pieces), sequences.next_id
        last: list[tuple] = []
        while left:  # the largest power of two that can be filled
            size = 1 << left.bit_length() - 1
            ending = OpenSequences(next_id, size, 1)
            rest = []
            for doc_id, start, doc_tokens, _, _, length, ids, _ in pieces:
                free = ending.room[0][0] if ending.room else size * (not ending.closed)
                cut = min(free, length)
                if cut:
                    ending.add(doc_id, start, doc_tokens, ids[: cut * ID_BYTES])
                if cut < length:
                    rest.append((doc_id, start + cut, doc_tokens, 0, 0, length - cut, ids[cut * ID_BYTES :], False))
            last += ending.closed
            pieces, left, next_id = rest, left - size, next_id + 1
        yield _batch(last)

    return join


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """The pieces that make up the packed sequences, each with its ids.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. A document is its
    text's ids and the end id 1; a null or empty text is the end id alone, and equal rows are
    packed each on their own. Every id lies in one piece: ``start`` counts the document's ids
    before it, ``offset`` those before it in its sequence, ``ids`` holds it as little-endian
    unsigned 32-bit integers. Sequences are full, or as long as a smaller power of two. An empty
    table gives no pieces.
    """
    schema = f"{PIECE}, open boolean"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = stored(
        rows.mapInArrow(_pack(tokenizer or default_tokenizer(), sequence_tokens, open_sequences), schema), "packed"
    )
    batch = F.shiftright("sequence_id", 32) / JOINED_PARTITIONS
    left = (
        packed.where("open")
        .withColumn("batch", F.floor(batch))
        .repartition("batch")
        .sortWithinPartitions("batch", "sequence_id", "offset")
        .drop("batch")
        .mapInArrow(_join(sequence_tokens), schema)
    )
    return packed.where("not open").unionByName(left).drop("open")
