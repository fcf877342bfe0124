"""Link documents that share most of their word shingles.

Each document's set of 5-word shingles is reduced to the minima of many universal hash functions.
Documents that agree in all minima of a band meet in its bucket. Comparing all pairs of a bucket
would grow with the square of a group of copies, so equal sets are one entry, and every entry is
first compared with the bucket's first one only. Where that leaves several components in a bucket,
all entries outside its largest component are compared with all entries of other components, block
by block; only pairs whose minima agree often enough leave a block. All such pairs are confirmed on
the full sets. Connected components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest

from pitwall.llm.components import connected_components
from pitwall.llm.process_memory import remember_only
from pitwall.llm.storage import stored

SHINGLE_WORDS = 5
#: Sets are linked if 100 * common shingles >= LINKED * all shingles.
LINKED = 75
#: Two sets at the limit miss all buckets in 1 of 50,000 cases.
BANDS, ROWS = 40, 5
#: The share of equal minima that is below the true similarity of a linked pair by 6 standard deviations.
LEAST_EQUAL = 0.57
#: Entries on either side of a block of comparisons.
BLOCK_ENTRIES = 1000

_SKETCH = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("set_key", pa.binary()),
        ("bands", pa.list_(pa.int64())),
        ("minima", pa.binary()),
    ]
)
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX
    return values ^ values >> np.uint64(29)


def shingles(text: str | None) -> np.ndarray:
    """The set of a text's shingles as sorted 64-bit hashes. A text with fewer words is one shingle."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if 0 < len(hashes) < SHINGLE_WORDS:
        return _mixed(np.array([(hashes * _PLACES[: len(hashes)]).sum() + np.uint64(len(hashes))], np.uint64))
    last = len(hashes) - SHINGLE_WORDS + 1
    return np.unique(_mixed(sum((hashes[n : n + last] * _PLACES[n] for n in range(SHINGLE_WORDS)), np.zeros(max(0, last), np.uint64))))


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    parts = [
        (short[at : at + 2048] * _FACTORS + _SHIFTS).min(axis=1) for at in range(0, len(short), 2048)
    ]
    return np.minimum.reduce(parts)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    remember_only("shingles")
    number = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, keys, bands, least = [], [], [], []
        for text in batch["text"]:
            found = shingles(text.as_py())
            sizes.append(len(found))
            if not len(found):
                for column in (keys, bands, least):
                    column.append(None)
                continue
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            values = minima(found)
            band = number
            for row in values.reshape(BANDS, ROWS).T:
                band = _mixed(band * _MIX + row)
            bands.append(band.astype(np.int64))
            least.append(values.astype(np.uint16).tobytes())
        columns = [pa.array(x, kind.type) for x, kind in zip((sizes, keys, bands, least), list(_SKETCH)[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema=_SKETCH)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([shingles(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["id", "shingles"])


@F.arrow_udf(BooleanType())
def _alike(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether the minima agree often enough for a link."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for x in (one, other))
    return pa.array((a == b).mean(axis=1) >= LEAST_EQUAL)


def similar(one: pa.BinaryScalar, other: pa.BinaryScalar) -> bool:
    a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= LINKED * (len(a) + len(b) - common)


@F.arrow_udf(BooleanType())
def _linked(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether the full sets are similar enough."""
    return pa.array([similar(a, b) for a, b in zip(one, other, strict=True)], pa.bool_())


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Pairs (a, b) with a column of each side, named a_ and b_."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(name).alias(f"{side}_{name}")), side)
    return pairs


def _alike_in_block(block: pa.Table) -> pa.Table:
    """The pairs of a left and a right entry in different components whose minima agree often enough."""
    left, right = (block.filter(pc.equal(block["left"], side)) for side in (True, False))
    one, other = (
        {name: side[name].to_numpy() for name in ("doc_id", "n_shingles", "component", "outside")} for side in (left, right)
    )
    a, b = (np.frombuffer(b"".join(side["minima"].to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for side in (left, right))
    pairs = []
    for n, doc_id in enumerate(one["doc_id"]):
        sizes = np.minimum(other["n_shingles"], one["n_shingles"][n]), np.maximum(other["n_shingles"], one["n_shingles"][n])
        # Two entries outside the largest component meet twice, once from each side.
        wanted = (other["component"] != one["component"][n]) & (~other["outside"] | (other["doc_id"] > doc_id))
        places = np.flatnonzero(wanted & (100 * sizes[0] >= LINKED * sizes[1]))
        found = other["doc_id"][places[(b[places] == a[n]).mean(axis=1) >= LEAST_EQUAL]] if len(places) else places
        pairs.append(np.stack([np.minimum(found, doc_id), np.maximum(found, doc_id)]))
    first, second = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    cell = pa.array([f"{block['band'][0]} {block['row'][0]} {block['column'][0]}"] * len(first), pa.string())
    return pa.table({"a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64()), "cell": cell})


def _links_in_cell(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Confirmed pairs of one block. A pair that other links of the block already join is not needed."""
    shingles: dict[int, list[pa.BinaryScalar]] = {}  # texts with one doc_id are one document
    for doc_id, found in zip(sets["id"].to_pylist(), sets["shingles"], strict=True):
        shingles.setdefault(doc_id, []).append(found)
    group = {doc_id: doc_id for doc_id in shingles}

    def root(doc_id: int) -> int:
        while group[doc_id] != doc_id:
            group[doc_id] = doc_id = group[group[doc_id]]
        return doc_id

    links = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
        if root(a) != root(b) and any(similar(*texts) for texts in product(shingles[a], shingles[b])):
            group[root(a)] = root(b)
            links.append((a, b))
    first, second = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64())})


def alike_across_components(buckets: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs (a, b) of a bucket that are in different components and whose minima agree often enough,
    with one of the blocks (``cell``) in which they met.

    ``buckets`` has ``band``, ``doc_id``, ``n_shingles`` and ``component``. A bucket of any size is
    dealt out in blocks; what lies in its largest component is never compared with itself.
    """
    counts = buckets.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("band").agg(
        F.max_by("component", "n").alias("largest"), F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("n_outside")
    )
    entries = buckets.join(mixed.where("n_outside > 0"), "band").withColumn("outside", F.col("component") != F.col("largest"))
    rows, columns = (F.ceil(F.col(name) / BLOCK_ENTRIES) for name in ("n_outside", "size"))
    place = F.xxhash64("doc_id")

    def cell(left: bool, row: Column, column: Column) -> Column:
        return F.struct(F.lit(left).alias("left"), row.alias("row"), column.alias("column"))

    as_left = F.transform(F.sequence(F.lit(0), columns - 1), lambda n: cell(True, F.pmod(place, rows), n))
    as_right = F.transform(F.sequence(F.lit(0), rows - 1), lambda n: cell(False, n, F.pmod(place, columns)))
    cells = F.when(F.col("outside"), F.concat(as_left, as_right)).otherwise(as_right)
    dealt = entries.join(sketches.select("doc_id", "minima"), "doc_id").withColumn("cell", F.explode(cells))
    dealt = dealt.select("band", "cell.*", "doc_id", "n_shingles", "component", "outside", "minima")
    return dealt.groupBy("band", "row", "column").applyInArrow(_alike_in_block, "a bigint, b bigint, cell string").groupBy("a", "b").agg(
        F.min("cell").alias("cell")
    )


def confirmed(alike: DataFrame, docs: DataFrame, name: str) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    alike = stored(alike, f"{name}-candidates")
    needed = alike.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "id bigint, shingles binary")
    links = _with_both(alike, sets, "shingles").where(_linked("a_shingles", "b_shingles"))
    return stored(links.select("a", "b"), f"{name}-links")


def confirmed_in_blocks(alike: DataFrame, docs: DataFrame) -> DataFrame:
    """Enough of the pairs (a, b, cell) whose full sets are similar enough to join all that they join.

    The pairs of a block are confirmed together, so that each document's set is sent to a block once
    and not with each of its pairs.
    """
    alike = stored(alike, "more-candidates")
    needed = alike.select(F.col("cell").alias("in_cell"), F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = docs.join(needed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = wanted.mapInArrow(_sets, "id bigint, shingles binary")
    links = alike.groupBy("cell").cogroup(needed.join(sets, "id").groupBy("in_cell"))
    return stored(links.applyInArrow(_links_in_cell, "a bigint, b bigint"), "more-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with its group of near duplicates.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Words are what white
    space separates, after lower-casing A-Z. Returns ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to) and ``kept`` (whether it is the document's own). Null,
    empty and blank texts have no shingles and no links. Rows with equal doc_ids are one document;
    rows without doc_id stay alone and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, minima binary"
    sketches = stored(docs.mapInArrow(_sketch, schema), "sketches")
    named = sketches.where("doc_id is not null and set_key is not null")
    firsts = named.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    same = named.join(firsts, "set_key").where("doc_id != first").select("first", "doc_id")
    same = stored(same, "equal-sets")
    entries = named.join(same.select("doc_id"), "doc_id", "left_anti")

    rows = entries.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    heads = rows.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head != last").drop("last")
    buckets = stored(rows.join(heads, "band"), "buckets")
    with_head = buckets.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    least = entries.select(F.col("doc_id").alias("id"), "minima")
    near_head = _with_both(with_head, least, "minima").where(_alike("a_minima", "b_minima")).select("a", "b")
    links = confirmed(near_head, docs, "first")
    found = connected_components(links)

    grouped = buckets.join(found, F.col("doc_id") == F.col("node"), "left")
    grouped = grouped.select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    rest = alike_across_components(grouped, entries).join(with_head, ["a", "b"], "left_anti")
    more = confirmed_in_blocks(rest, docs)
    equal = same.toDF("a", "b")
    groups = connected_components(links.unionByName(more).unionByName(equal))
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
