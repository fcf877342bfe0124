"""Token ids of a corpus as binary files that a training loader can map into memory.

A file holds the ids of consecutive documents as one array of 2-byte (4-byte for large
vocabularies) little-endian integers. Where each document begins, and its doc_id, are stored as
Elias-Fano sequences, so that no table of 64-bit offsets is needed:

    8 bytes  b"TOKENS01"
    6 x 8    bytes an id takes, ids, documents without doc_id, smallest doc_id,
             bytes of the boundaries, bytes of the doc_ids
    ids | boundaries (documents + 1 values) | doc_ids less the smallest
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import elias_fano
from pitwall.llm.storage import new_folder, stored
from pitwall.llm.tokens import default_tokenizer, encoder

MAGIC = b"TOKENS01"
HEAD = struct.Struct("<8sQQQqQQ")
END_ID = 0
#: A file is closed once it has so many ids, so that readers need little memory.
FILE_IDS = 1 << 23
FILES = "path string, part int, number int, documents bigint, ids bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_FILES_ARROW = pa.schema(
    [("path", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64())]
)
_DOCUMENTS_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)


def file_bytes(doc_ids: list[int | None], ids: list[np.ndarray], width: int) -> bytes:
    """One file. ``doc_ids`` rise, those that are missing come first."""
    known = np.array([doc_id for doc_id in doc_ids if doc_id is not None], np.int64)
    least = int(known[0]) if len(known) else 0
    boundaries = elias_fano.encode(np.cumsum([0, *map(len, ids)]))
    names = elias_fano.encode(known.astype(np.uint64) - np.uint64(least % (1 << 64)))
    array = np.concatenate(ids).astype(f"<u{width}")
    head = HEAD.pack(MAGIC, width, len(array), len(ids) - len(known), least, len(boundaries), len(names))
    return head + array.tobytes() + boundaries + names


class TokenFile:
    """Documents of an open file; reads the boundaries first and ids only as asked for."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        magic, self.width, self.ids, self.unnamed, self.least, bounds, names = HEAD.unpack(source.read(HEAD.size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        source.seek(HEAD.size + self.width * self.ids)
        self.boundaries = elias_fano.Sequence(source.read(bounds))
        self.names = elias_fano.Sequence(source.read(names))

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def read(self, first: int, last: int) -> np.ndarray:
        """The ids of documents first to last - 1, concatenated."""
        start, end = self.boundaries[first], self.boundaries[last]
        self.source.seek(HEAD.size + self.width * start)
        return np.frombuffer(self.source.read(self.width * (end - start)), f"<u{self.width}")

    def doc_ids(self) -> list[int | None]:
        return [None] * self.unnamed + [self.least + int(name) for name in self.names.decode()]


def _write(folder: str, tokenizer: str, file_ids: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_encoder, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        width = 2 if text_encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            name = f"{part:06}-{number:06}-{uuid.uuid4().hex}.tokens"  # each attempt of a task writes its own
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(doc_ids, ids, width))
            return pa.RecordBatch.from_pylist(
                [{"path": f"{folder}/{name}", "part": part, "number": number, "documents": len(ids), "ids": held}],
                schema=_FILES_ARROW,
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = np.frombuffer(text_encoder.encode(text.as_py() or ""), "<u4")
                ids.append(np.append(found, END_ID).astype(f"<u{width}"))
                doc_ids.append(doc_id.as_py())
                held += len(ids[-1])
                if held >= file_ids:
                    yield close()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield close()

    return write


def write_token_files(
    docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, file_ids: int = FILE_IDS
) -> DataFrame:
    """Write the ids of all texts in ascending doc_id order; returns the list of files.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Each document ends with
    id 0; a null or empty text is that id alone. Documents without doc_id come first, equal
    doc_ids follow each other. The list has ``path``, its place (``part``, ``number``), and the
    number of documents and ids in the file; only listed files count, as attempts that failed may
    have left others. An empty table gives an empty list.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(in_order.mapInArrow(_write(folder, tokenizer or default_tokenizer(), file_ids), FILES), "token-list")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for listed in batch.to_pylist():
            files, path = fs.FileSystem.from_uri(listed["path"])
            with files.open_input_file(path) as source:
                held = TokenFile(source)
                bounds, names = held.boundaries.decode(), held.doc_ids()
                first = 0
                while first < len(held):  # about a million ids at once
                    last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + (1 << 20), "right")) - 1)
                    ids = held.read(first, last).astype("<u4").tobytes()
                    cuts = (bounds[first : last + 1] - bounds[first]) * 4
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[first:last], pa.int64()),
                            pa.array(bounds[first:last] + listed["start"]),
                            pa.array(np.diff(bounds[first : last + 1])),
                            pa.array([ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                        ],
                        schema=_DOCUMENTS_ARROW,
                    )
                    first = last


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of listed files: ``doc_id``, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))  # a row for each file
    # the list is tiny, but each row stands for a whole file: a number keeps Spark from joining the tasks
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "path").mapInArrow(_read, DOCUMENTS)
