"""Find passages of benchmark items in documents, by a prefix-filtered set join.

An item leaks where 10 consecutive words of it (all words of a shorter item) stand in a document.
Comparing every window of every item with every position would be a join of all pairs. As a
window can only match where its rarest word stands, that word is the prefix of each window: a
document gives a candidate only where such a word stands, with the place and length that a window
around it must have. Candidates and windows are then joined on all their words. So frequent words
of an item cost nothing, and equal passages alone share a key.

How rare words are is counted over all documents. Counts, and the signature of the windows that
tells documents what may match, are tables of a fixed size by hash; what shares an entry costs
time but never changes a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.process_memory import remember_only
from pitwall.llm.storage import stored

WINDOW_WORDS = 10
#: Entries of the word counts and of the windows' signature, which all tasks receive.
ENTRIES = 1 << 20
#: Words that a task counts before it adds them up by hash, and candidates that it passes on at once.
HELD_WORDS, ROWS_AT_ONCE = 200_000, 10_000
#: Words are runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z.
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

SPANS = "array<struct<first: int, last: int>>"
Shape = tuple[int, int]


def words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8; null has none."""
    return (text or "").encode().translate(_LETTERS).split()


def entry(part: bytes) -> int:
    """Where a word, a window or a word's shape stands in tables of a fixed size."""
    return crc32(part) % ENTRIES


def _shaped(word: bytes, shape: Shape) -> bytes:
    return b"%d/%d %s" % (*shape, word)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (text.as_py() for text in batch["text"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, held = np.zeros(ENTRIES, np.int64), Counter()

    def add_up() -> None:
        np.add.at(counts, [entry(word) for word in held], list(held.values()))
        held.clear()

    for batch in batches:
        for text in _texts(batch):
            held.update(set(words(text)))
            if len(held) > HELD_WORDS:
                add_up()
    if held:
        add_up()
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["entry", "docs"])


def word_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents words occur, by the entry of the word."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count, "entry bigint, docs bigint")
    total = counted.groupBy("entry").agg(F.sum("docs").alias("docs")).toArrow()  # at most ENTRIES rows
    counts = np.zeros(ENTRIES, np.int64)
    counts[total["entry"].to_numpy()] = total["docs"].to_numpy()
    return counts


def _windows(counts: np.ndarray, size: int) -> Callable:
    kinds = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
    names = ["item_id", "window", "place", "length", "entries"]

    def of_item(item_id: int | None, text: str | None) -> Iterator[tuple]:
        found = words(text)
        for first in range(max(1, len(found) - size + 1) if found else 0):
            window = found[first : first + size]
            place = min(range(len(window)), key=lambda n: (counts[entry(window[n])], window[n]))
            whole, word = b" ".join(window), window[place]
            yield item_id, whole, place, len(window), [entry(x) for x in (word, _shaped(word, (place, len(window))), whole)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = zip(batch["item_id"].to_pylist(), _texts(batch), strict=True)
            for rows in batched((row for item in items for row in of_item(*item)), ROWS_AT_ONCE):
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)

    return windows


def item_windows(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """The windows of all items, each with the place of its rarest word."""
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(
        _windows(word_counts(docs), window_words), "item_id bigint, window binary, place int, length int, entries array<int>"
    )
    return stored(found, "benchmark-windows")


def possible_windows(found: list[bytes], signature: bytes, shapes: list[Shape]) -> Iterator[tuple[int, int, bytes]]:
    """Where windows may stand in a text, with their words."""
    here = {}
    for word in set(found):
        if signature[crc32(word) % ENTRIES]:
            here[word] = [shape for shape in shapes if signature[entry(_shaped(word, shape))]]
    for at, word in enumerate(found if here else ()):
        for place, length in here.get(word, ()):
            first = at - place
            if first >= 0 and first + length <= len(found):
                window = b" ".join(found[first : first + length])
                if signature[entry(window)]:
                    yield first, first + length, window


def _candidates(signature: bytes, shapes: list[Shape]) -> Callable:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]

    def of_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for number, text in enumerate(_texts(batch)):
            found = words(text)
            yield number, len(found), None, None, None
            for window in possible_windows(found, signature, shapes):
                yield number, None, *window

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remember_only("benchmark passages")
        for batch in batches:
            own = batch.drop_columns(["text"])
            for rows in batched(of_batch(batch), ROWS_AT_ONCE):
                number, *columns = zip(*rows, strict=True)
                arrays = [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*own.take(pa.array(number)).columns, *arrays], [*own.schema.names, "n_words", "first", "last", "window"]
                )

    return candidates


def _with_candidates(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """A row with ``n_words`` for each row, and one for each place where a window may stand."""
    entries = windows.select(F.explode("entries").alias("entry")).distinct().toArrow()  # at most ENTRIES rows
    signature = np.zeros(ENTRIES, np.uint8)
    signature[entries["entry"].to_numpy()] = 1
    shapes = [tuple(shape) for shape in windows.select("place", "length").distinct().collect()]  # by window size alone
    own = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "text")
    return rows.mapInArrow(
        _candidates(signature.tobytes(), shapes), f"{own}, n_words bigint, first int, last int, window binary"
    )


def _merged(spans: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    joined = (merged([(span["first"], span["last"]) for span in row or ()]) for row in spans.to_pylist())
    return pa.array([[{"first": first, "last": last} for first, last in row] for row in joined], kind)


def benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where benchmark items stand in each document.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns
    are ignored. Returns a row for each row of ``docs``: ``n_words``, ``spans`` of word positions
    (``first`` to ``last`` - 1) that windows of items cover, and the ``items`` they come from, in
    order. Null and empty texts have no words and no windows. Words hit by an item without id
    count, the item is not listed; items with equal ids count as one.
    """
    windows = item_windows(docs, items, window_words)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    found = stored(_with_candidates(rows, windows), "benchmark-candidates")
    places = found.where("window is not null").select("row", "first", "last", "window")
    spans = places.join(windows, "window", "left_semi").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    listed = places.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
    listed = listed.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    joined = F.arrow_udf(_merged, SPANS)
    result = found.where("window is null").join(spans, "row", "left").join(listed, "row", "left")
    listed_items = F.coalesce("items", F.array().cast("array<bigint>"))
    return result.select("doc_id", "n_words", joined("spans").alias("spans"), listed_items.alias("items"))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, in whose text no window of an item stands."""
    windows = item_windows(docs, items, window_words)

    def digest(text: str) -> F.Column:
        return F.sha2(F.col(text).cast("string").cast("binary"), 256)

    rows = docs.select(digest("text").alias("digest"), F.col("text").cast("string"))
    places = _with_candidates(rows, windows).where("window is not null")
    hit = stored(places.join(windows, "window", "left_semi").select("digest").distinct(), "benchmark-texts")
    return docs.alias("docs").join(hit.alias("hit"), digest("docs.text") == F.col("hit.digest"), "left_anti")
