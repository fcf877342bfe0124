"""Spelling variants against a comparison of all pairs of words, on made-up words."""

import random
from collections import Counter

import pytest

from pitwall.llm.spelling_variants import near, spelling_variants


def changed(word):
    """All words that one changed letter makes of a word."""
    letters = "abcdeé÷"
    return {
        *(word[:n] + word[n + 1 :] for n in range(len(word))),
        *(word[:n] + letter + word[n:] for n in range(len(word) + 1) for letter in letters),
        *(word[:n] + letter + word[n + 1 :] for n in range(len(word)) for letter in letters),
    } - {word}


def test_near_is_one_changed_letter():
    rng = random.Random(1)
    for _ in range(3000):
        word, other = ("".join(rng.choices("ab", k=rng.randrange(6, 9))) for _ in range(2))
        if len(word) <= len(other):
            assert near(word, other) == (other in changed(word)), (word, other)


@pytest.mark.parametrize("block_words", [20_000, 3])
def test_spelling_variants(spark, monkeypatch, block_words):
    monkeypatch.setattr("pitwall.llm.spelling_variants.BLOCK_WORDS", block_words)
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé", [5, 2, 1, 1], k=rng.randrange(5, 9))) for _ in range(400)}
    counts = {word: rng.choice([1, 4, 5, 7, 30, 200, 1100]) for word in words}
    said = [word.replace("b", "B") for word, n in counts.items() for _ in range(n)]
    rng.shuffle(said)
    texts = [" ".join(said[at : at + 500]) for at in range(0, len(said), 500)]
    made = [(n, text, 0) for n, text in enumerate(texts)] + [(None, None, 0), (1, "", 0), (1, " 7! ", 0)]
    docs = spark.createDataFrame(made, "doc_id long, text string, n int")  # one name clashes

    known = {word: n for word, n in counts.items() if len(word) > 5 and n >= 5}
    close = {word: changed(word) & known.keys() for word in known}
    best = {word: min(close[word], key=lambda other: (-known[other], other), default=None) for word in known}
    form = {word: other if other and known[other] >= 5 * known[word] else None for word, other in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {row.word: row for row in spelling_variants(docs).collect()}
    assert {word: (row.n, row.n_near, row.form, row.form_n, row.root) for word, row in found.items()} == {
        word: (n, len(close[word]), form[word], known.get(form[word]), root(word)) for word, n in known.items()
    }
    assert Counter(map(bool, form.values()))[True] > 20 and any(root(word) != form[word] for word in form if form[word])
    assert spelling_variants(docs.limit(0)).count() == 0
