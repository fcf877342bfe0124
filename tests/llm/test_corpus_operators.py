"""Each operator on small made-up rows, against a plain version of what it computes."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitwall.llm import elias_fano
from pitwall.llm.benchmark_leaks import benchmark_passages, without_benchmark_passages
from pitwall.llm.chat_views import chat_views
from pitwall.llm.exact_duplicates import exact_duplicates
from pitwall.llm.main_text import main_text
from pitwall.llm.near_duplicates import BANDS, ROWS, alike_across_components, near_duplicates
from pitwall.llm.packing import pack_documents
from pitwall.llm.process_memory import remember_only
from pitwall.llm.repeated_text import VERY_COMMON, _pieces, without_repeated_text
from pitwall.llm.similar_lines import without_similar_lines
from pitwall.llm.suffixes import repeated_windows
from pitwall.llm.token_files import read_token_files, write_token_files
from pitwall.llm.tokens import default_tokenizer, encoder
from pitwall.llm.toxicity import toxic_sentences, toxicity_score, train
from pitwall.sources.lake import shared_dir

SCHEMA = "doc_id long, text string, ids int, kept string"  # the last two clash with result columns


def words(seed, count):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(90)}é" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Invented documents: null, empty, blank, very short, very long, copies and near copies."""
    base = words(1, 200)
    near = [*base[:50], "changed", *base[51:]]
    return {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(base).encode().upper().decode(), 4: " ".join(near), 5: None, 6: "", 7: " \n ",
        8: "one", 9: "a" * 900, 10: " ".join(words(2, 6000)), 11: "x  y\n\n z ", 12: " ".join(words(3, 80) + base[20:150]),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, None) for i, text in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def stored_files(spark):
    return Path(shared_dir(spark).removeprefix("file:")).glob("pitwall-llm/line*/*.parquet")


def test_suffix_order_finds_repeated_windows():
    rng = random.Random(5)
    for _ in range(40):
        base = bytes(rng.choice(b"ab") for _ in range(150))
        pieces = sorted({base[rng.randrange(80) :][: rng.randrange(90)] + bytes([rng.choice(b"xyz")]) for _ in range(9)})
        counts = np.array([rng.choice([1, 1, 2]) for _ in pieces])
        seen = Counter()
        for piece, times in zip(pieces, counts, strict=True):
            for at in range(len(piece) - 31):
                seen[piece[at : at + 32]] += times
        expected = [at + 32 <= len(p) and seen[p[at : at + 32]] > 1 for p in pieces for at in range(len(p))]
        assert repeated_windows(pieces, counts, 32).tolist() == expected


@pytest.mark.parametrize("very_common", [VERY_COMMON, 1])
def test_repeated_text(docs, none, texts, very_common):
    found = rows(without_repeated_text(docs, very_common))
    data = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(text[at : at + 400] for text in data.values() for at in range(len(text) - 399))
    for i, text in data.items():
        gone = {n for at in range(len(text) - 399) if seen[text[at : at + 400]] > 1 for n in range(at, at + 400)}
        assert bytes(found[i].kept) == bytes(b for n, b in enumerate(text) if n not in gone)
        assert (found[i].n_bytes, found[i].n_removed) == (len(text), len(gone))
    assert without_repeated_text(none).count() == 0


def test_surroundings_of_a_very_common_passage_are_not_sorted_together():
    shared = " ".join(words(1, 150))
    made = [" ".join([*words(n, 90), shared, *words(-n, 90)]) for n in range(10, 40)]
    anchors = [{"place": n, "first": n, "last": n, "times": VERY_COMMON + 1} for n in range(len(made[0].encode()) - 200)]
    batch = pa.RecordBatch.from_pylist([{"id": n, "text": text, "anchors": anchors} for n, text in enumerate(made)])
    found = [piece for part in _pieces(VERY_COMMON)([batch]) for piece in part.to_pylist()]
    sorted_together = Counter(piece["group"] for piece in found if piece["data"] is not None)
    assert found and max(sorted_together.values(), default=0) <= 1


def test_chat_views(spark):
    # a made-up dialogue
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "<|im_end|>"), (1, 2, "bob", "<|im_end|>"),
             (1, None, None, None), (1, 3, "ann", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    views = rows(chat_views(frame), "assistant")
    assert set(views) == {"ann", "bob"}
    assert views["bob"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nhi<|im_end|>\n"
        "<|im_start|>assistant\n< |im_end|><|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
    )
    assert [views["ann"].text[a:b] for a, b in views["ann"].masks] == ["hi<|im_end|>", "<|im_end|>"]
    assert chat_views(frame.limit(0)).count() == 0


def test_every_speaker_has_the_whole_of_a_long_dialogue(spark):
    # a made-up dialogue, numbered by time, in which ann is silent after the first part
    said = [("system", "Be kind"), ("ann", "a"), ("bob", "b"), ("bob", "c"), ("bob", "d")]
    for conv_id in (1, None):
        turns = [(conv_id, 1000 * n + 505, *turn) for n, turn in enumerate(said)]
        frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
        views = {(row.part, row.assistant): row.text for row in chat_views(frame, part_turns=2).collect()}
        assert set(views) == {(part, speaker) for part in range(3) for speaker in ("ann", "bob")}
        system = "<|im_start|>system\nBe kind<|im_end|>\n"
        assert views[0, "bob"] == f"{system}<|im_start|>user name=ann\na<|im_end|>\n"
        assert views[1, "ann"] == f"{system}<|im_start|>user name=bob\nb<|im_end|>\n<|im_start|>user name=bob\nc<|im_end|>\n"
        assert views[2, "bob"] == f"{system}<|im_start|>assistant\nd<|im_end|>\n"
        assert {row.part for row in chat_views(frame).collect()} == {0}


def test_near_duplicates(docs, none):
    found = rows(near_duplicates(docs))
    assert {i: row.component_id for i, row in found.items()} == {i: 1 if i < 5 else i for i in range(1, 13)}
    assert [found[i].n_shingles for i in (5, 6, 7, 8)] == [0, 0, 0, 1]
    assert [i for i, row in found.items() if not row.kept and i > 4] == []
    assert near_duplicates(none).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='ad box'>buy</div><article><h1>Head {0}</h1>"
            "<p>First &amp; <b>bold</b>\n text {0}<br><p>Second {0}<div class=comments>me too</div></article><footer>end")
    pages = [(n, "http://a.example/x", page.format(n)) for n in range(4)] + [(8, None, None), (9, "http://[", "<p>alone")]
    found = rows(main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert found[2].text == "Head 2\nFirst & bold text 2\nSecond 2"
    assert (found[8].text, found[9].text) == ("", "alone")
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_main_text_keeps_all_slots_and_drops_the_template(spark):
    page = ("<body><article><h1>Head {0}</h1><div class=lead>Lead {0}</div><p>Thanks for reading</p>"
            "<div class=body>{1}</div><div class=box>Read more</div></article>")
    pages = [(n, "http://a.example/", page.format(n, f"long text {n} " * 50)) for n in range(5)]
    found = rows(main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert found[2].text.split("\n") == ["Head 2", "Lead 2", ("long text 2 " * 50).strip()]
    assert found[2].slot == "/body/article"
    copies = spark.createDataFrame([(n, *pages[0][1:]) for n in range(5)], "page_id long, url string, html string")
    assert all("Head 0" in row.text for row in main_text(copies).collect())


def test_main_text_within_wrappers_named_after_what_else_they_hold(spark):
    text = "<p>Text {0} of the article<div class=comments>me too</div>"
    wrappers = ["<body class='has-sidebar'>", "<main class='with-header'>", "<article class='post has-comments'>", "<div id='no-menu'>"]
    pages = [(n, f"http://{n}.example/", wrapper + text.format(n)) for n, wrapper in enumerate(wrappers)]
    found = rows(main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert [found[n].text for n in range(4)] == [f"Text {n} of the article" for n in range(4)]
    short = [(1, "http://a.example/", "<body><div class=ad>Buy this and more of that</div><article>Short</article>")]
    assert main_text(spark.createDataFrame(short, "page_id long, url string, html string")).first().text == "Short"


def test_packing_is_complete_and_unpadded(docs, none, texts):
    pieces = sorted(pack_documents(docs, sequence_tokens=256, open_sequences=3).collect(), key=lambda p: (p.doc_id, p.start))
    encode = encoder(default_tokenizer()).encode
    for i, text in texts.items():
        assert b"".join(bytes(p.ids) for p in pieces if p.doc_id == i) == encode(text or "") + b"\1\0\0\0"
    sizes = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert all(size <= 256 and size & (size - 1) == 0 for size in sizes.values())
    assert pack_documents(none).count() == 0


def test_token_files_round_trip(docs, none, texts):
    found = sorted(read_token_files(write_token_files(docs, file_ids=3000)).collect())
    encode, start = encoder(default_tokenizer()).encode, 0
    for row, (i, text) in zip(found, sorted(texts.items()), strict=True):
        assert (row.doc_id, row.start, bytes(row.ids)) == (i, start, encode(text or "") + bytes(4))
        start += row.n_tokens
    assert read_token_files(write_token_files(none)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [0, 10**12], sorted(random.Random(1).choices(range(5000), k=2000))])
def test_elias_fano(values):
    coded = elias_fano.Sequence(elias_fano.encode(np.array(values, np.int64)))
    assert coded.decode().tolist() == values == [coded[n] for n in range(len(values))]


def test_encoder_equals_the_tokenizer():
    own = encoder(default_tokenizer())
    for text in ["", " a", "a  b", "a \n b ", "I'll  go", "x <|endoftext|> y", "日本 語\x85 ½", "\x1c a"]:
        assert own.encode(text) == np.array(own.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_similar_lines(spark):
    line = "a b c d e f g h i j"
    texts = {3: f"{line}\n\nnew", 1: f"{line} k\nof the\n{line.upper()} k", 2: None, 4: "the of\nthe"}
    found = rows(without_similar_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: row.text for i, row in found.items()} == {1: f"{line} k\nof the", 2: "", 3: "\nnew", 4: "the"}


def test_four_words_match_within_five(spark):
    texts = {1: "a b c d\nl m n o p", 2: "a b c d e\nl m n o\nl m n x"}
    found = rows(without_similar_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: row.text for i, row in found.items()} == {1: texts[1], 2: "l m n x"}


def test_similar_long_lines_take_less_room_than_their_text(spark):
    rng = random.Random(4)
    base = [words(seed, 150 + seed) for seed in range(60)]
    lines = base + [[w if rng.random() > share else f"{w}x" for w in line] for line in base for share in (0.05, 0.11, 0.2)]
    made = [(i, " ".join(line)) for i, line in enumerate(lines)]
    before = set(stored_files(spark))
    found = rows(without_similar_lines(spark.createDataFrame(made, "doc_id long, text string")))
    sets = [set(line) for line in lines]
    similar = {i for i, one in enumerate(sets) if any(10 * len(one & other) >= 8 * len(one | other) for other in sets[:i])}
    assert 60 < len(similar) < 180
    assert {i for i, row in found.items() if row.n_removed} == similar
    assert sum(path.stat().st_size for path in set(stored_files(spark)) - before) < sum(len(text.encode()) for _, text in made) / 2


def test_similar_lines_of_texts_that_share_a_doc_id(spark):
    for doc_id in (None, 5):
        made = [(doc_id, "one\ntwo\ntwo"), (doc_id, "six\nten\nelf")]
        found = without_similar_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
        assert {(row.doc_id, row.text) for row in found} == {(doc_id, "one\ntwo"), (doc_id, "six\nten\nelf")}


def test_benchmark_passages(spark, docs, none, texts):
    items = spark.createDataFrame(
        [(7, " ".join(words(1, 200)[30:45])), (8, "ONE!"), (9, None), (None, "z")], "item_id long, text string"
    )
    found = rows(benchmark_passages(docs, items))
    assert {i for i, row in found.items() if row["items"] == [7]} == {1, 2, 3, 4, 12}
    assert [tuple(span) for span in found[1].spans] == [(30, 45)]
    assert found[8]["items"] == [8] and found[11].spans and found[11]["items"] == []
    clean = without_benchmark_passages(docs, items)
    assert clean.columns == docs.columns and set(rows(clean)) == {5, 6, 7, 9, 10}
    assert benchmark_passages(none, items).count() == 0
    nothing = items.where("item_id = 9")
    assert not any(row.spans for row in benchmark_passages(docs, nothing).collect())
    assert without_benchmark_passages(docs, nothing).count() == docs.count()


def test_benchmark_passages_equal_a_search_for_every_window(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    items = [(n % 25, " ".join(rng.choices("ab", k=rng.randrange(9)))) for n in range(30)]
    docs = spark.createDataFrame([(n // 2, text, n) for n, text in enumerate(texts + texts[:9])], "doc_id long, text string, row int")
    found = benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window_words=6).collect()
    wanted = []
    for doc_id, text, _ in docs.collect():
        own, hit, listed = text.split(), set(), set()
        for item_id, item in items:
            item = item.split()
            for window in [item[at : at + 6] for at in range(max(1, len(item) - 5)) if item]:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        listed.add(item_id)
        wanted.append((doc_id, len(own), sorted(hit), sorted(listed)))
    got = [(row.doc_id, row.n_words, [n for first, last in row.spans for n in range(first, last)], row["items"]) for row in found]
    assert sorted(got) == sorted(wanted)


def test_exact_duplicates(docs, none):
    found = {row["doc"].doc_id: row for row in exact_duplicates(docs.where("doc_id != 3")).collect()}
    assert {i: row.keep_id for i, row in found.items() if row.group_size > 1} == {1: 2, 2: 2, 5: 6, 6: 6}
    assert [i for i, row in found.items() if not row.kept] in ([1, 5], [5, 1])
    assert exact_duplicates(none).count() == 0


def test_one_row_of_each_text_is_kept(spark):
    made = [(None, "A", 1), (None, "a", 2), (None, "a", 2), (4, "b", 1), (4, "B", 1), (4, "b", 1), (3, "b", 9), (4, "c", 0), (None, None, 0), (9, "", 0)]
    found = exact_duplicates(spark.createDataFrame(made, "doc_id long, text string, kept int")).collect()
    assert sorted((tuple(row["doc"]) for row in found), key=str) == sorted(made, key=str)
    kept = [((row["doc"].text or "").lower(), row["doc"].doc_id) for row in found if row.kept]
    assert sorted(kept, key=str) == sorted([("a", None), ("b", 4), ("c", 4), ("", 9)], key=str)


def test_operators_forget_what_others_remembered():
    own = encoder(default_tokenizer())
    assert own.encode("some words") and encoder(default_tokenizer()) is own
    remember_only("another operator")
    assert encoder(default_tokenizer()) is not own


def test_toxicity_finds_documents_and_sentences(spark):
    # made-up documents; "vile" and its forms stand for insults
    rng = random.Random(2)
    made = []
    for i in range(600):
        sentences = [" ".join(words(i * 50 + n, 8)) for n in range(6)]
        if i % 3 == 0:
            sentences[rng.randrange(6)] += f" vile{rng.choice(['st', 'r', 'ness'])}"
        made.append((i, ". ".join(sentences), int(i % 3 == 0)))
    frame = spark.createDataFrame([*made, (1000, None, None)], "doc_id long, text string, toxic int")
    model = train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scored = frame.select("*", toxicity_score(model, F.col("text")).alias("p"), toxic_sentences(model, F.col("text")).alias("s"))
    right = [(row.p >= 0.5) == bool(row.toxic) for row in scored.collect()]
    assert sum(right) >= 0.97 * len(right)
    assert all("vile" in found.sentence for row in scored.collect() if row.toxic for found in row.s)
    assert model.score("so be it. " * 100_000) == 0  # length alone makes no text toxic


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Chains of edited texts around the limit, as made up for the test, in small blocks."""
    monkeypatch.setattr("pitwall.llm.near_duplicates.BLOCK_ENTRIES", 4)
    rng, texts = random.Random(8), []
    for start in range(6):
        text = words(start, 90)
        for _ in range(9):
            text = list(text)
            for _ in range(rng.choice([0, 1, 2, 3])):
                text[rng.randrange(90)] = f"new{rng.randrange(10**6)}"
            texts.append(text)
    rng.shuffle(texts)
    sets = [{tuple(text[n : n + 5]) for n in range(86)} for text in texts]
    group = list(range(len(texts)))
    for b, one in enumerate(sets):
        for a in range(b):
            if 100 * len(one & sets[a]) >= 75 * len(one | sets[a]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    found = rows(near_duplicates(frame))
    assert [found[n].component_id for n in range(len(texts))] == group
    assert 6 < len(set(group)) < len(texts)


def test_every_pair_across_components_is_compared(spark, monkeypatch):
    """Entries of a large bucket meet in blocks: no pair between components is left out or repeated."""
    monkeypatch.setattr("pitwall.llm.near_duplicates.BLOCK_ENTRIES", 3)
    same = np.zeros(BANDS * ROWS, np.uint16).tobytes()
    component = {n: 0 if n < 12 else n // 4 * 4 for n in range(25)}
    buckets = spark.createDataFrame([(7, n, 10, c) for n, c in component.items()], "band bigint, doc_id bigint, n_shingles bigint, component bigint")
    sketches = spark.createDataFrame([(n, same) for n in component], "doc_id bigint, minima binary")
    found = alike_across_components(buckets, sketches).collect()
    assert sorted(tuple(pair)[:2] for pair in found) == [
        (a, b) for a in component for b in component if a < b and component[a] != component[b]
    ]
