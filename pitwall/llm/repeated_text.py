"""Remove every passage that stands anywhere else in a corpus.

A passage of 400 bytes counts as repeated if the same bytes also start at any other place. Equal
passages are found by sorting all suffixes column by column (see suffixes.py). As that would be
too much for whole corpora, only places that can repeat are sorted:

1. In every document, the least hash of any 128 neighbouring 32-byte strings is an anchor. Equal
   passages have equal anchors, so a passage with an anchor that stands nowhere else is unique.
2. What is left is cut into pieces around the least anchor of each passage. Equal pieces are
   counted, and pieces with the same anchor meet in one task, which sorts their suffixes. Passages
   with a common anchor are dealt out by their distance to it, too. Those with a very common one
   are counted one by one by their digests, so that no task has to hold all surroundings of a
   passage that stands in millions of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.suffixes import repeated_windows

WINDOW = 400
GRAM, NEAR = 32, 128
#: An anchor with more occurrences is dealt out by distance, in steps that shrink as it gets more common.
COMMON = 1000
#: Passages around an anchor with more occurrences are counted one by one. This bounds the pieces that are sorted together.
VERY_COMMON = 8000
#: Bytes of pieces that are sorted at once; small enough for a processor's cache.
BLOCK_BYTES = 250_000

_random = np.random.default_rng(7)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64)
_FACTORS = _random.integers(0, 1 << 63, 8, np.uint64) | np.uint64(1)
SPANS = "array<struct<first: int, last: int>>"
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the GRAM bytes at each place."""
    hashes, width = _BYTES[np.frombuffer(data, np.uint8)], 1
    while width < GRAM:
        hashes = hashes[:-width] * _FACTORS[width.bit_length()] + hashes[width:]
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes * _FACTORS[0]


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring hashes, the place of the first one that is least."""
    count = len(hashes) - width + 1
    least, place, done = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while done < width:
        step = min(done, width - done)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        place = np.where(right, place[step:], place[:-step])
        done += step
    return place[:count]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last place of every run of equal values."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return np.append(0, cuts), np.append(cuts, len(values)) - 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            found: dict[str, list] = {name: [] for name in ("id", "anchor", "place", "first", "last")}
            for doc, text in zip(part["id"].to_pylist(), part["text"], strict=True):
                data = text.as_py().encode()
                if len(data) < WINDOW:
                    continue
                hashes = gram_hashes(data)
                places = least_places(hashes, NEAR)
                first, last = runs(places)
                found["id"].append(np.full(len(first), doc))
                found["anchor"].append(hashes[places[first]].astype(np.int64))
                found["place"].append(places[first])
                found["first"].append(first.astype(np.int32))
                found["last"].append(last.astype(np.int32))
            if found["id"]:
                yield pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in found.items()})


def candidate_starts(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Where passages can begin, as (first, last), if only these stretches have repeated anchors."""
    inner = WINDOW - GRAM - NEAR + 1
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    cuts = np.flatnonzero(first[1:] > last[:-1] + 1) + 1
    begins, ends = first[np.append(0, cuts)], last[np.append(cuts, len(first)) - 1]
    return [(int(a), int(b) - inner) for a, b in zip(begins, ends, strict=True) if b - a >= inner]


_PIECES = pa.schema(
    [("id", pa.int64()), ("start", pa.int32()), ("group", pa.int64()), ("piece", pa.binary()), ("data", pa.binary())]
)


def _pieces(very_common: int) -> Callable:
    """Cut passages that can repeat into pieces, named by what they hold. Single passages have no data."""
    wide = WINDOW - GRAM + 1

    def cut(row: dict) -> Iterator[tuple]:
        data, anchors = row["text"].encode(), row["anchors"]
        first, last = (np.array([anchor[name] for anchor in anchors]) for name in ("first", "last"))
        times = {anchor["place"]: anchor["times"] for anchor in anchors}
        for begin, end in candidate_starts(first, last):
            hashes = gram_hashes(data[begin : end + WINDOW])
            places = least_places(hashes, wide)
            for a, b in zip(*runs(places), strict=True):
                place = int(places[a])
                common = times.get(begin + place, 0)
                if common > very_common:
                    for start in range(begin + int(a), begin + int(b) + 1):
                        yield row["id"], start, 0, hashlib.blake2b(data[start : start + WINDOW], digest_size=16).digest(), None
                    continue
                step = max(8, 512 * COMMON // max(COMMON, common))
                for distance in range((place - int(b)) // step, (place - int(a)) // step + 1):
                    low = max(int(a), place - distance * step - step + 1)
                    high = min(int(b), place - distance * step)
                    piece = data[begin + low : begin + high + WINDOW]
                    name = hashlib.blake2b(piece, digest_size=16).digest()
                    yield row["id"], begin + low, hash((int(hashes[place]), distance)), name, piece

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                found = (piece for row in batch.slice(at, 200).to_pylist() for piece in cut(row))
                while rows := list(islice(found, 20_000)):
                    columns = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind.type) for column, kind in zip(columns, _PIECES, strict=True)], schema=_PIECES
                    )

    return pieces


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated passages in whole groups of pieces, as spans of the pieces."""
    names: list[bytes] = []
    data: list[bytes] = []
    times: list[int] = []
    held, size, last = 0, 0, None

    def found() -> pa.RecordBatch:
        marks = repeated_windows(data, np.array(times), WINDOW)
        spans, at = [], 0
        for piece in data:
            starts = marks[at : at + len(piece)]
            at += len(piece)
            if not starts.any():
                spans.append(None)
                continue
            first, end = runs(starts)
            spans.append([{"first": int(a), "last": int(b) + WINDOW} for a, b in zip(first, end, strict=True) if starts[a]])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(spans, _SPANS)], ["piece", "spans"])

    for batch in batches:
        for group, name, piece, count in zip(*(batch[n].to_pylist() for n in ("group", "piece", "data", "times")), strict=True):
            if group != last:
                if data and size == 1 and times[-1] == 1:  # alone in its group, so nothing can equal it
                    names.pop(), times.pop()
                    held -= len(data.pop())
                size = 0
                if held > BLOCK_BYTES:
                    yield found()
                    names, data, times, held = [], [], [], 0
            names.append(name)
            data.append(piece)
            times.append(count)
            held, last, size = held + len(piece), group, size + 1
    if data:
        yield found()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of the texts."""
    for batch in batches:
        kept, removed, spans_left = [], [], []
        for text, found in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            data = text.as_py().encode()
            merged: list[list[int]] = []
            for first, last in sorted((span["first"], span["last"]) for span in found or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(last, merged[-1][1])
                else:
                    merged.append([first, last])
            edges = [0, *(edge for span in merged for edge in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append(len(data) - len(kept[-1]))
            spans_left.append([{"first": a, "last": b} for a, b in merged])
        columns = [pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()), pa.array(removed, pa.int64())]
        columns += [pa.array(spans_left, _SPANS), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def without_repeated_text(docs: DataFrame, very_common: int = VERY_COMMON) -> DataFrame:
    """Every document without the bytes of passages that stand anywhere else, the same document included.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes`` of the text in UTF-8, ``n_removed``, the removed ``spans`` (bytes ``first`` to
    ``last`` - 1, not touching each other) and the ``kept`` bytes. All copies of a passage go.
    Null counts as empty, texts of fewer than 400 bytes stay whole, and repeated rows are copies
    of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("id", F.xxhash64("doc_id", "text"))
    anchors = stored(
        docs.select("id", "text").mapInArrow(_anchors, "id bigint, anchor bigint, place int, first int, last int"), "anchors"
    )
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    by_doc = anchors.join(repeated, "anchor").groupBy("id")
    by_doc = by_doc.agg(F.collect_list(F.struct("place", "first", "last", "times")).alias("anchors"))
    pieces = docs.join(by_doc, "id").select("id", "text", "anchors")
    pieces = stored(pieces.mapInArrow(_pieces(very_common), "id bigint, start int, group bigint, piece binary, data binary"), "pieces")
    distinct = pieces.where("data is not null").groupBy("group", "piece").agg(F.count(F.lit(1)).alias("times"), F.first("data").alias("data"))
    spans = (
        distinct.repartition("group")
        .sortWithinPartitions("group", "piece")
        .mapInArrow(_sort, f"piece binary, spans {SPANS}")
        .where("spans is not null")
    )
    single = pieces.where("data is null").groupBy("piece").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit(WINDOW).alias("last"))).cast(SPANS)
    spans = spans.unionByName(single.select("piece", whole.alias("spans")))
    moved = F.transform("spans", lambda span: F.struct((span["first"] + F.col("start")).alias("first"), (span["last"] + F.col("start")).alias("last")))
    found = pieces.select("id", "start", "piece").join(spans, "piece").select("id", moved.alias("spans"))
    found = found.groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS}, kept binary"
    return docs.join(found, "id", "left").select("doc_id", "text", "spans").mapInArrow(_remove, schema)
