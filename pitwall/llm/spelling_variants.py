"""Group the spelling variants of a corpus' words around their usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To find
near words without comparing all pairs, words are arranged in a trie by how often they hold each of
several groups of letters. One changed letter adds at most one letter to a group and takes at most
one from a group, so a depth-first search with a budget of one surplus and one deficit letter
reaches the leaves of all near words. Words in these leaves are then compared letter by letter.

The tries are dealt out over tasks: as one change leaves either the first or the last three letters
of a word as they are, near words of one length or of neighbouring lengths meet in the trie of
these letters. Large tries are dealt out further in blocks, each of which all words of the trie search.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter, ne

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Words need so many letters and occurrences.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A near word is the usual form if it occurs so many times as often.
USUAL = 5
#: Letters at the start or the end that near words share; at most half of LEAST_LETTERS.
AFFIX = 3
LETTER_GROUPS = 10
#: Words that a task arranges in one trie, about.
BLOCK_WORDS = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find, counts = regex.compile(LETTERS).findall, Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in pc.ascii_lower(batch["text"]):
            counts.update(word for word in find(text.as_py() or "") if len(word) >= LEAST_LETTERS)
            if len(counts) > COUNTED_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """The words of ``text`` with at least six letters, and how often they occur, if at least five times.

    A word is as many letters of Latin-1 as stand together; A-Z are lower-cased.
    """
    found = docs.select(F.col("text").cast("string")).mapInArrow(_counts, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _letter_counts(word: str) -> tuple[int, ...]:
    counts = [0] * LETTER_GROUPS
    for letter in word:
        counts[ord(letter) % LETTER_GROUPS] += 1
    return tuple(counts)


def near(word: str, other: str) -> bool:
    """Whether one changed letter, or one more letter in ``other``, is all that differs."""
    half = len(word) // 2  # one half stays as it is
    if word[:half] != other[:half] and word[half:] != other[half - len(word) :]:
        return False
    if len(word) == len(other):
        return sum(map(ne, word, other)) == 1
    at = next((n for n, (a, b) in enumerate(zip(word, other, strict=False)) if a != b), len(word))
    return len(other) == len(word) + 1 and word[at:] == other[at + 1 :]


class LetterTrie:
    """Words by their counts of one group of letters after the other."""

    def __init__(self, words: list[tuple[str, int]]) -> None:
        self.root: dict = {}
        self.known: dict[tuple[int, ...], list[list[tuple[str, int]]]] = {}
        for word in words:
            node = self.root
            *path, last = _letter_counts(word[0])
            for count in path:
                node = node.setdefault(count, {})
            node.setdefault(last, []).append(word)

    def leaves(self, word: str) -> list[list[tuple[str, int]]]:
        """All leaves with at most one letter more in a group and one less in another."""
        counts = _letter_counts(word)
        if (found := self.known.get(counts)) is not None:
            return found
        found = self.known[counts] = []

        def search(node: dict, depth: int, surplus: int, deficit: int) -> None:
            if depth == LETTER_GROUPS:
                found.append(node)
                return
            count = counts[depth]
            if (child := node.get(count)) is not None:
                search(child, depth + 1, surplus, deficit)
            if surplus and (child := node.get(count + 1)) is not None:
                search(child, depth + 1, 0, deficit)
            if deficit and (child := node.get(count - 1)) is not None:
                search(child, depth + 1, surplus, 0)

        search(self.root, 0, 1, 1)
        return found


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each trie for the words near to each of its words; rows come sorted by trie.

    Gives each word the number of near words and the most frequent of them, for each trie apart.
    """
    columns = ("trie", "block", "at_end", "length", "word", "n", "held")
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in columns), strict=True))
    for (_, _, at_end, length), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        group = list(group)
        trie = LetterTrie([(word, n) for *_, word, n, held in group if held])
        found: dict[str, list] = {}
        for *_, word, n, _ in group if trie.root else ():
            for leaf in trie.leaves(word):
                for other, times in leaf:
                    # words of one length meet twice, and words that share both ends in two tries
                    if (len(word) < length or word < other) and not (at_end and word[:AFFIX] == other[:AFFIX]) and near(word, other):
                        for one, best in ((word, (-times, other)), (other, (-n, word))):
                            known = found.setdefault(one, [0, best])
                            known[0] += 1
                            known[1] = min(known[1], best)
        if found:
            numbers, best = zip(*found.values(), strict=True)
            times, others = zip(*best, strict=True)
            arrays = [pa.array(found.keys(), pa.string()), pa.array(numbers, pa.int64()), pa.array(times, pa.int64()), pa.array(others, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "n_near", "minus_n", "other"])


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` of each of ``words`` that has near words, and of these the most frequent one as
    ``other``, the first in code-point order among equals, with its ``other_n``.
    """
    ends = F.array(
        *(
            F.struct(F.lit(at_end).alias("at_end"), affix.alias("trie"), (F.length("word") + more).alias("length"))
            for at_end, affix in ((False, F.substring("word", 1, AFFIX)), (True, F.substring("word", -AFFIX, AFFIX)))
            for more in (0, 1)
        )
    )
    rows = words.select("word", "n", F.explode(ends).alias("at")).select("at.*", "word", "n")
    key = ["trie", "at_end", "length"]
    sizes = rows.where(F.col("length") == F.length("word")).groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).alias("blocks"))
    # each word searches all blocks of a trie and is held by one of them if it has the trie's length
    dealt = rows.join(sizes, key).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    own = (F.col("length") == F.length("word")) & (F.pmod(F.xxhash64("word"), "blocks") == F.col("block"))
    dealt = dealt.withColumn("held", own).drop("blocks").repartition(*key, "block").sortWithinPartitions(*key, "block")
    found = dealt.mapInArrow(_near_words, "word string, n_near bigint, minus_n bigint, other string")
    best = F.min(F.struct("minus_n", "other"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.other").alias("other"), (-F.col("best.minus_n")).alias("other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms of ``forms`` (word, form) lead to; each round doubles the steps followed."""
    followed = forms.withColumnRenamed("form", "root")
    while True:
        further = followed.toDF("root", "next")
        longer = followed.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer, "word-roots")
        followed = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return followed


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of ``word_counts(docs)`` with its usual form.

    Takes ``text`` of ``docs``; other columns are ignored, null and empty texts have no words, and
    repeated rows count again. Returns ``word``, ``n``, ``n_near`` (how many words are near), ``form``
    (the most frequent near word, the first in code-point order among equals, if it occurs at least
    five times as often), ``form_n`` and ``root``: the word that following forms leads to, which is
    the word itself if it has no form. An empty table gives no rows.
    """
    words = stored(word_counts(docs), "words")
    found = words.join(near_words(words), "word", "left")
    usual = F.col("other_n") >= USUAL * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("other")).alias("form"), F.when(usual, F.col("other_n")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
