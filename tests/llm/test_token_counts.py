"""Token counts against the tokenizer library itself, on made-up texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from pitwall.llm.token_counts import TokenCounter, default_model, prefix_scan, token_counts

ALPHABETS = ["abcdefghij kl", "ab ", "  a\n\t", "日本語の ー", "éÀß▁ x", "<s></s><0x0A> ", "0123456789 ", "a", "ththeining ", "\0​﻿\U0001f600é "]


def made_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choice(rng.choice(ALPHABETS) if n % 2 else ALPHABETS[n // 2 % 10]) for _ in range(rng.randrange(60))) for n in range(count)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


@pytest.fixture(scope="module")
def machine():
    return TokenCounter(default_model())


def test_counts_equal_the_library(machine, library):
    for text in made_texts(5000):
        assert machine.count(machine.written(text)) == len(library.encode(text)), repr(text)


def test_chunks_compose_to_the_whole_however_a_text_is_cut(machine, library):
    rng = random.Random(4)
    for text in made_texts(600):
        written, chunks = machine.written(text), []
        while written:
            size = rng.choice([1, 2, 5, 20])
            chunks.append(machine.chunk(written[:size]))
            written = written[size:]
        if chunks:
            assert machine.total(prefix_scan(chunks, machine.compose)[-1]) == len(library.encode(text)), repr(text)


def test_little_memory_changes_nothing(monkeypatch, library):
    monkeypatch.setattr("pitwall.llm.token_counts.REMEMBERED_STEPS", 7)
    monkeypatch.setattr("pitwall.llm.token_counts.REMEMBERED_WORDS", 3)
    small = TokenCounter(default_model())
    for text in made_texts(300):
        assert small.count(small.written(text)) == len(library.encode(text))


@pytest.mark.parametrize("chunk_characters", [7, 1 << 20])
def test_every_row_is_counted(spark, library, chunk_characters):
    texts = [*made_texts(40), None, "", "x" * 5000, "one two " * 3000]
    made = [(n, text, -1) for n, text in enumerate(texts)] + [(0, texts[0], -1), (None, texts[1], -1), (None, texts[1], -1), (1, "other text", -1)]
    docs = spark.createDataFrame(made, "doc_id long, text string, n_tokens int")  # one name clashes
    found = [(row.doc_id, row.n_bytes, row.n_tokens) for row in token_counts(docs, chunk_characters=chunk_characters).collect()]
    expected = [(doc_id, len((text or "").encode()), len(library.encode(text or ""))) for doc_id, text, _ in made]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_counts(docs.limit(0)).count() == 0
