"""Learn which sentences are toxic from labels of whole documents.

A document is a bag of sentences and is toxic if at least one of them is. Each sentence gets a
probability from its words, zero if none of them is telling, so that length alone makes no text
toxic; the document's is their noisy-or, 1 - product(1 - p). Training
adjusts the word weights so that this agrees with the document labels, so one telling sentence
explains a long document. The sentence probabilities then show where the trouble is.

A word's features are the word, its first 4, 5 and 6 characters and its last 5, hashed, so that
unseen forms of a known word count too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.process_memory import remember_only

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_TOXIC, SAMPLE_CLEAN = 4000, 6000
FEATURES = 1 << 20
#: A feature must occur in so many documents of the sample.
LEAST_DOCUMENTS = 3
#: It must occur in more toxic documents than expected, by so many standard deviations.
LEAST_DEVIATION = 2.0
EPOCHS, PENALTY = 200, 0.3
#: The log-odds of being toxic that a sentence with telling words starts from.
PRIOR = -11.0
SENTENCES = re.compile(r"[^.!?\n]+")
WORDS = re.compile(r"\w+")
#: Words whose weights each process remembers; the memory is emptied when it is full.
REMEMBERED = 100_000


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word."""
    parts = {"=" + word, *("^" + word[:n] for n in (4, 5, 6) if len(word) >= n)}
    if len(word) > 5:
        parts.add(word[-5:] + "$")
    return [zlib.crc32(part.encode()) % FEATURES for part in sorted(parts)]


def _sentence_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of every sentence, concatenated, and how many each sentence has."""
    for batch in batches:
        all_features, sizes = [], []
        for text in batch["text"].to_pylist():
            sentences = [
                sorted({feature for word in set(WORDS.findall(sentence)) for feature in features(word)})
                for sentence in SENTENCES.findall((text or "").lower())
            ]
            all_features.append([feature for sentence in sentences for feature in sentence])
            sizes.append([len(sentence) for sentence in sentences if sentence])
        arrays = [pa.array(x, pa.list_(pa.int32())) for x in (all_features, sizes)]
        yield pa.RecordBatch.from_arrays([batch["toxic"], *arrays], ["toxic", "features", "sizes"])


@dataclass
class ToxicityModel:
    """Weights of features, with the probability of a sentence and of a document."""

    weights: np.ndarray
    prior: float
    words: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        used = np.flatnonzero(self.weights)
        return {"used": used, "values": self.weights[used], "prior": self.prior}

    def __setstate__(self, state: dict) -> None:
        self.weights, self.prior, self.words = np.zeros(FEATURES), state["prior"], {}
        self.weights[state["used"]] = state["values"]

    def _word(self, word: str) -> float:
        return float(self.weights[features(word)].sum())

    def sentence_odds(self, sentence: str) -> float:
        """Log-odds that a lower-case sentence is toxic; a repeated word counts once."""
        known, odds = self.words, self.prior
        for word in set(WORDS.findall(sentence)):
            if (weight := known.get(word)) is None:
                weight = known[word] = self._word(word)
            odds += weight
        return odds

    def sentences(self, text: str | None) -> list[tuple[str, float]]:
        """Each sentence with its probability, which is 0 if no word in it has a weight."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        parts = SENTENCES.findall(text or "")
        odds = np.array([self.sentence_odds(part.lower()) for part in parts])
        chances = np.where(odds > self.prior, 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)
        return list(zip(parts, chances.tolist(), strict=True))

    def score(self, text: str | None) -> float:
        """The noisy-or of the sentences; 0 for a text without any."""
        found = [chance for _, chance in self.sentences(text)]
        return float(0 - np.expm1(np.log1p(-np.minimum(found, 1 - 1e-12)).sum())) if found else 0.0


def fit(toxic: np.ndarray, bags: list[np.ndarray], sizes: list[np.ndarray]) -> ToxicityModel:
    """Fit weights to documents, given the features of their sentences and the sentences' sizes.

    Only features that are clearly more frequent in toxic documents are tried, and no weight falls
    below zero: harmless words don't make up for an insult. A first run with a penalty finds the
    few features that matter, a second one without it sets their weights.
    """
    weights = np.zeros(FEATURES)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(weights, PRIOR)
    seen, seen_toxic = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)
    for bag, is_toxic in zip(bags, toxic, strict=True):
        distinct = np.unique(bag)
        seen[distinct] += 1
        seen_toxic[distinct] += int(is_toxic)
    expected = seen * toxic.mean()
    telling = (seen >= LEAST_DOCUMENTS) & (seen_toxic - expected > LEAST_DEVIATION * np.sqrt(expected))
    # only the few telling features of each document are held together
    used = [telling[bag] for bag in bags]
    flat = np.concatenate([bag[told] for bag, told in zip(bags, used, strict=True)])
    first = np.cumsum([0, *(len(size) for size in sizes)])
    sentence = np.concatenate(
        [np.repeat(np.arange(at, at + len(size)), size)[told] for at, size, told in zip(first, sizes, used, strict=False)]
    )
    doc = np.repeat(np.arange(len(sizes)), [len(size) for size in sizes])
    for penalty, epochs in ((PENALTY, EPOCHS), (0.0, EPOCHS)):
        used = telling[flat]
        flat, sentence = flat[used], sentence[used]
        names, feature = np.unique(flat, return_inverse=True)
        told, row = np.unique(sentence, return_inverse=True)  # the other sentences add nothing
        of = doc[told]
        weight, scale = weights[names], seen[names] ** 0.8
        for _ in range(epochs):
            odds = PRIOR + np.bincount(row, weight[feature], len(told))
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            quiet = np.bincount(of, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(sizes))
            none = np.exp(quiet)[of]
            slope = np.where(toxic[of] == 1, -chance * none / np.maximum(1 - none, 1e-12), chance)
            gradient = np.bincount(feature, slope[row], len(names)) + penalty
            weight = np.maximum(0, weight - gradient / scale)
        weights[names] = weight
        telling = weights > 0
    return ToxicityModel(weights, PRIOR)


def held_out(doc_id) -> F.Column:
    """Documents that are never trained on: every fifth by the checksum of the doc_id.

    Documents without doc_id have no label to train on and count as not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, most_toxic: int = SAMPLE_TOXIC, most_clean: int = SAMPLE_CLEAN
) -> ToxicityModel:
    """Fit a model on labelled documents that are not held out.

    Takes ``doc_id`` and ``text`` of ``docs``, ``doc_id`` and ``toxic`` of ``labels``. Of each class
    at most so many documents are used, chosen by a hash of the doc_id. Rows without label count
    as unlabelled. If a class is missing, every document scores 0.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(
        F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    order = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").orderBy(order).limit(most_toxic)
    clean = known.where("toxic = 0").orderBy(order).limit(most_clean)
    chosen = F.broadcast(toxic.unionByName(clean))  # as many rows as the limits allow
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id")
    sample = texts.select("text", "toxic").mapInArrow(
        _sentence_features, "toxic int, features array<int>, sizes array<int>"
    )
    rows = sample.toArrow()
    bags = [row.values.to_numpy() for row in rows["features"]] if len(rows) else []
    sizes = [row.values.to_numpy() for row in rows["sizes"]] if len(rows) else []
    return fit(rows["toxic"].to_numpy(), bags, sizes)


def toxicity_score(model: ToxicityModel, text: F.Column) -> F.Column:
    """A column with the probability that a text is toxic, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remember_only("toxicity", model.words.clear)
        for batch in texts:
            yield pa.array([model.score(value.as_py()) for value in batch], pa.float64())

    return score(text.cast("string"))


def toxic_sentences(model: ToxicityModel, text: F.Column, least: float = 0.5) -> F.Column:
    """A column with the sentences whose own probability is at least ``least``, in order."""

    @F.arrow_udf("array<struct<sentence: string, score: double>>")
    def locate(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        for batch in texts:
            yield pa.array(
                [
                    [{"sentence": part.strip(), "score": p} for part, p in model.sentences(value.as_py()) if p >= least]
                    for value in batch
                ],
                kind,
            )

    return locate(text.cast("string"))
