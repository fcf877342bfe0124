"""Remove lines that are nearly equal to an earlier line anywhere in a corpus.

Two lines match if their sets of words have a Jaccard similarity of at least 0.8. An exact join
finds all matches without comparing all lines: with the words of every line ordered by rarity, two
matching lines must share one of their first few words. Candidates also need similar sizes and
signatures; their full sets then decide. Only those few lines are read again for their words, as
the sets of all lines take more room than the text. Lines with equal sets are one entry of the join,
so that frequent lines cost no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pitwall.llm.storage import stored

#: Lines match if 100 * common words >= MATCH * all words.
MATCH = 80
#: Words are counted in so many classes; any order of words gives all matches, a good one is fast.
CLASSES = 1 << 18
#: Sets of more words than this have a second signature of so many bits, as long lines fill the first.
LONG, WIDE = 64, 512


def line_words(line: str) -> set[bytes]:
    """The set of a line's words, lower-cased A-Z."""
    return set(line.encode().lower().split())


def _hashes(words: np.ndarray) -> np.ndarray:
    return (pd.util.hash_array(words, categorize=False) >> 1).astype(np.int64)


def _occurrences(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all different words of some lines, and for each occurrence its line and which hash it has."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(lines))
    line = np.repeat(np.arange(len(lines)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    found = words.flatten().dictionary_encode()
    which = found.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(found.dictionary, "").to_numpy(zero_copy_only=False)[which]  # outer spaces leave empty words
    return _hashes(found.dictionary.to_numpy(zero_copy_only=False)), line[real], which[real]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES, np.int64)
    for part in _parts(batches):
        hashes, _, which = _occurrences(part["text"])
        np.add.at(counts, hashes % CLASSES, np.bincount(which, minlength=len(hashes)))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["class", "times"])


def _lines(counts: np.ndarray) -> Callable:
    """Describe the set of words of every line that has any.

    ``set_key`` is equal for equal sets. Each word flips one bit of ``signature``, so that two sets
    differ in at least as many words as their signatures in bits; the same holds for ``wide``, which
    only large sets have. ``rarest`` are the words, as short
    hashes, of which matching sets share one; sets of up to 3 words match equal ones only.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            split = pc.split_pattern(part["text"], "\n")
            n_lines = pc.list_value_length(split).to_numpy(zero_copy_only=False)
            hashes, line, which = _occurrences(split.flatten())
            order = np.lexsort((hashes, counts[hashes % CLASSES]))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            entries = np.sort(line << 32 | rank[which])
            entries = entries[np.diff(entries, prepend=-1) != 0]
            line, words = entries >> 32, hashes[order[entries & 0xFFFFFFFF]]

            starts = np.flatnonzero(np.diff(line, prepend=-1))
            sizes = np.diff(starts, append=len(line))
            n_rarest = np.where(sizes > 3, sizes - -(-sizes * MATCH // 100) + 1, 0)
            place = np.arange(len(line)) - np.repeat(starts, sizes)
            rarest = (words[place < np.repeat(n_rarest, sizes)] >> 31).astype(np.uint32).view(np.int32)
            doc = np.repeat(np.arange(len(n_lines)), n_lines)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            long = np.repeat(sizes > LONG, sizes)
            row = np.repeat(np.cumsum(sizes > LONG) - 1, sizes)[long]
            n_wide = np.where(sizes > LONG, WIDE // 64, 0)
            bits = np.bincount(row * WIDE + (words[long] >> 6) % WIDE, minlength=n_wide.sum() * 64) % 2
            wide = np.packbits(bits.astype(np.uint8)).view(np.int64)
            with_words = line[starts]
            docs = pa.array(doc[with_words])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(docs),
                    part["text_key"].take(docs),
                    pa.array(number[with_words].astype(np.int32)),
                    pa.array(np.add.reduceat(words, starts) if len(starts) else words),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(np.bitwise_xor.reduceat(np.int64(1) << (words & 63), starts) if len(starts) else words),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rarest)).astype(np.int32)), pa.array(rarest)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_wide)).astype(np.int32)), pa.array(wide)),
                ],
                ["doc_id", "text_key", "line", "set_key", "n_words", "signature", "rarest", "wide"],
            )

    return lines


def _asked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        keys, lines = [], []
        for text, asked in zip(part["text"], part["asked"].to_pylist(), strict=True):
            found = text.as_py().split("\n")
            keys.extend(one["set_key"] for one in asked)
            lines.extend(found[one["line"]] for one in asked)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lines, pa.string())], ["set_key", "text"])


@F.arrow_udf(BooleanType())
def _match(one: pa.Array, other: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(one.to_pylist(), other.to_pylist(), strict=True):
        a, b = line_words(a), line_words(b)
        common = len(a & b)
        out.append(100 * common >= MATCH * (len(a) + len(b) - common))
    return pa.array(out, pa.bool_())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The later sets of those pairs that match."""
    for side in ("earlier", "later"):
        pairs = pairs.join(texts.select(F.col("set_key").alias(side), F.col("text").alias(f"{side}_text")), side)
    return pairs.where(_match("earlier_text", "later_text")).select("later").distinct()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, texts = [], []
        for text, removed in zip(batch["text"], batch["removed"].to_pylist(), strict=True):
            found, gone = text.as_py().split("\n"), set(removed or ())
            lines.append(len(found))
            texts.append("\n".join(line for number, line in enumerate(found) if number not in gone))
        removed = pa.array([len(set(x or ())) for x in batch["removed"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(lines, pa.int64()), removed, pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_removed", "text"],
        )


def without_similar_lines(docs: DataFrame) -> DataFrame:
    """Every document without the lines that match an earlier one.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns ``doc_id``,
    ``n_lines``, ``n_removed`` and the remaining ``text``. Earlier means a smaller doc_id, or a
    line further up; matches count whether or not the earlier line is removed itself. Blank lines
    stay. Null counts as empty; documents without doc_id come before all others, different texts with
    equal doc_ids are ordered by a hash, and equal rows keep and lose the same lines.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63) + 1)).alias("doc_id"), text)
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    totals = docs.select("text").mapInArrow(_count, "class bigint, times bigint").groupBy("class").agg(F.sum("times"))
    counts = np.zeros(CLASSES, np.int64)
    for row in totals.toLocalIterator():  # at most CLASSES rows
        counts[row[0]] = row[1]
    schema = "doc_id bigint, text_key bigint, line int, set_key bigint, n_words int, signature bigint, rarest array<int>, wide array<bigint>"
    lines = stored(docs.mapInArrow(_lines(counts), schema), "lines")

    sets = lines.where("n_words > 3").groupBy("set_key").agg(*[F.first(c).alias(c) for c in ("n_words", "signature", "rarest")])
    entries = sets.select(F.posexplode("rarest").alias("place", "word"), "rarest", "set_key", "signature", "n_words")
    before = F.get("rarest", F.col("place") - 1).alias("before")
    entries = entries.select("word", before, "set_key", "signature", "n_words", (F.col("n_words") - F.col("place")).alias("n_left"))
    a, b = entries.alias("a"), entries.alias("b")
    differing = F.bit_count(F.col("a.signature").bitwiseXOR(F.col("b.signature")))
    size = F.col("a.n_words") + F.col("b.n_words")
    # each match is found by its first common word, whose words before differ; no more words than are left can be common
    pairs = a.join(
        b,
        (F.col("a.word") == F.col("b.word"))
        & F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True))
        & (F.col("a.set_key") < F.col("b.set_key"))
        & (F.col("a.n_words") * 100 >= F.col("b.n_words") * MATCH)
        & (F.col("b.n_words") * 100 >= F.col("a.n_words") * MATCH)
        & (F.least("a.n_left", "b.n_left") * (100 + MATCH) >= size * MATCH)
        & (differing * (100 + MATCH) <= size * (100 - MATCH)),
    )
    pairs = pairs.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct()

    sets = lines.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key", "line")).alias("first"), F.first("n_words").alias("n_words"), F.first("wide").alias("wide")
    )
    for side in ("a", "b"):
        values = [F.struct("first", "set_key").alias(f"{side}_set"), F.col("n_words").alias(f"{side}_words"), F.col("wide").alias(f"{side}_wide")]
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), *values), side)
    apart = F.zip_with("a_wide", "b_wide", lambda one, other: F.coalesce(F.bit_count(one.bitwiseXOR(other)), F.lit(0)))
    differing = F.aggregate(apart, F.lit(0), lambda total, part: total + part)
    pairs = pairs.where(differing * (100 + MATCH) <= (F.col("a_words") + F.col("b_words")) * (100 - MATCH))
    pairs = pairs.select(F.least("a_set", "b_set").alias("earlier"), F.greatest("a_set", "b_set").alias("later"))
    pairs = stored(pairs, "line-pairs")

    asked = pairs.select(F.col("earlier").alias("set")).union(pairs.select("later")).distinct()
    asked = asked.groupBy(F.col("set.first.doc_id").alias("doc_id"), F.col("set.first.text_key").alias("text_key")).agg(
        F.collect_list(F.struct("set.set_key", "set.first.line")).alias("asked")
    )
    texts = docs.join(asked, ["doc_id", "text_key"]).select("text", "asked").mapInArrow(_asked_lines, "set_key bigint, text string")
    texts = texts.groupBy("set_key").agg(F.first("text").alias("text"))  # equal rows give it twice
    # nearly all candidates match, and one match is enough: the others are only compared if the first fails
    first = pairs.groupBy(F.col("later.set_key").alias("later")).agg(F.min("earlier").alias("earlier"))
    matched = _confirmed(first.select("later", F.col("earlier.set_key").alias("earlier")), texts)
    others = pairs.select(F.col("later.set_key").alias("later"), F.col("earlier.set_key").alias("earlier"))
    matched = matched.union(_confirmed(others.join(matched, "later", "left_anti"), texts)).withColumnRenamed("later", "set_key")

    firsts = sets.select("set_key", "first").join(matched.withColumn("matched", F.lit(True)), "set_key", "left")
    gone = lines.select("doc_id", "text_key", "line", "set_key").join(firsts, "set_key")
    gone = gone.where(F.col("matched") | (F.struct("doc_id", "text_key", "line") > F.col("first")))
    removed = gone.groupBy("doc_id", "text_key").agg(F.collect_list("line").alias("removed"))
    result = docs.join(removed, ["doc_id", "text_key"], "left").select("doc_id", "text", "removed")
    result = result.mapInArrow(_without, "doc_id bigint, n_lines bigint, n_removed bigint, text string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63) + 1)))
