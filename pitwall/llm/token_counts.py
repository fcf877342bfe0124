"""Count the tokens of texts with a finite-state machine compiled from a sentencepiece BPE model.

How BPE splits a text depends on few facts about what came before: the pieces that the last
characters may still begin, and the token that ends in front of each of them. These facts are the
states. A transition reads one character and says by how much the number of tokens grows (or
falls, when a longer piece replaces several). Transitions are compiled when a text first needs them.

Where no piece of the vocabulary holds two neighbouring characters together, the text before no
longer matters. So a chunk of a long text maps any state at its start to a state at its end in a
short form: the characters before its first such place, the tokens up to its last one, and the
characters after it. These maps compose associatively. The chunks of a long text are therefore
counted apart, by any number of tasks, and a prefix scan then joins them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from pitwall.llm.process_memory import remember_only

SPACE = "▁"
#: Longer texts are counted in chunks of so many characters.
CHUNK_CHARACTERS = 1 << 20
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Transitions that each process remembers; the memory is emptied when it is full.
REMEMBERED_STEPS = 600_000
#: Words that each process remembers, and their length at most; when full, the older half is forgotten.
REMEMBERED_WORDS, REMEMBERED_CHARACTERS = 600_000, 40
NORMAL_PIECE = 1


class ChunkMap(NamedTuple):
    """Characters up to the first place where the text before stops to matter, the tokens from there
    to the last such place, and the characters after it. Without such a place, ``tokens`` is None and
    ``head`` the whole chunk.
    """

    head: str
    tokens: int | None
    tail: str


class _State(dict):
    """The transitions from one state: character -> (next state, growth of the number of tokens).

    ``begun`` has an entry for each place where the next piece may have begun: the characters since,
    the token that ends there (empty if it cannot matter) and how many tokens fewer there were.
    """

    def __init__(self, machine: TokenCounter, begun: tuple[tuple[str, str, int], ...]) -> None:
        self.machine, self.begun = machine, begun

    def __missing__(self, character: str) -> tuple[_State, int]:
        step = self[character] = self.machine.step(self.begun, character)
        return step


class _Words(dict):
    """The tokens of words, read when first needed; long ones are not remembered."""

    def __init__(self, machine: TokenCounter) -> None:
        self.machine = machine

    def __missing__(self, word: str) -> int:
        tokens = self.machine.run(word)
        if len(word) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_WORDS:
                for old in list(islice(self, REMEMBERED_WORDS // 2)):
                    del self[old]
            self[word] = tokens
        return tokens


class TokenCounter:
    """Counts tokens as ``SentencePieceProcessor(model_file=path).encode(text)`` returns them."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        setup = model.normalizer_spec
        own_pieces = {piece.type for piece in model.pieces} & {ModelProto.SentencePiece.USER_DEFINED, ModelProto.SentencePiece.UNUSED}
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or not model.trainer_spec.byte_fallback
            or setup.precompiled_charsmap
            or setup.remove_extra_whitespaces
            or not setup.escape_whitespaces
            or model.trainer_spec.treat_whitespace_as_suffix
            or own_pieces
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback that keeps texts as they are")
        self.before_text = SPACE if setup.add_dummy_prefix else ""
        self.pieces = {piece.piece for piece in model.pieces if piece.type == NORMAL_PIECE}
        self.beginnings = {piece[:n] for piece in self.pieces for n in range(1, len(piece))}
        self.joined = {a + b for piece in self.pieces for a, b in pairwise(piece)}
        if any(a != SPACE and b == SPACE for a, b in self.joined):
            raise ValueError(f"{path} has pieces that span words")
        setup.add_dummy_prefix = False
        self.tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, _State] = {}
        self.words = _Words(self)
        self.n_steps = 0

    def state(self, begun: tuple[tuple[str, str, int], ...] = (("", "", 0),)) -> _State:
        if (found := self.states.get(begun)) is None:
            found = self.states[begun] = _State(self, begun)
        return found

    def _side_by_side(self, token: str, following: str) -> bool:
        """Whether the tokenizer leaves two neighbouring tokens as they are.

        A sequence of tokens is what the tokenizer returns exactly if this holds for all neighbours.
        """
        pair = (token, following)
        if (found := self.neighbours.get(pair)) is None:
            expected = [part for part in pair if part]
            found = self.neighbours[pair] = self.tokenizer.encode(token + following, out_type=str) == expected
        return found

    def step(self, begun: tuple[tuple[str, str, int], ...], character: str) -> tuple[_State, int]:
        """Compile one transition."""
        self.n_steps += 1
        if self.n_steps > REMEMBERED_STEPS:
            for state in self.states.values():
                state.clear()
            self.states.clear()
            self.neighbours.clear()
            self.n_steps = 0
        if character not in self.pieces:  # no piece holds it: it becomes a token for each of its bytes
            return self.state(), len(character.encode())
        for since, before, fewer in begun:
            token = since + character
            if token in self.pieces and self._side_by_side(before, token):
                growth = 1 - fewer
                break
        still = [
            (since + character, before if since or before[-1:] + character in self.joined else "", fewer + growth)
            for since, before, fewer in begun
            if since + character in self.beginnings
        ]
        return self.state((*still, ("", token, 0))), growth

    def run(self, characters: str) -> int:
        """Read characters that nothing matters before, one by one, and return their tokens."""
        state, total = self.state(), 0
        for character in characters:
            state, growth = state[character]
            total += growth
        return total

    def count(self, characters: str) -> int:
        """The tokens of characters that nothing matters before; spaces are written as in the pieces.

        As no piece goes on from another character to a space, words with the spaces before them
        are chunks that only need to be read once and then add up.
        """
        return sum(map(self.words.__getitem__, WORDS.findall(characters)))

    def written(self, text: str) -> str:
        """A text with spaces as in the pieces, and with what the tokenizer puts before it."""
        return self.before_text + text.replace(" ", SPACE) if text else ""

    def chunk(self, characters: str) -> ChunkMap:
        """What a chunk does to the state before it."""
        cuts = (n for n in range(1, len(characters)) if characters[n - 1 : n + 1] not in self.joined)
        if (first := next(cuts, None)) is None:
            return ChunkMap(characters, None, "")
        last = next(n for n in range(len(characters) - 1, 0, -1) if characters[n - 1 : n + 1] not in self.joined)
        return ChunkMap(characters[:first], self.count(characters[first:last]), characters[last:])

    def compose(self, one: ChunkMap, other: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if one.tokens is None and other.tokens is None:
            return self.chunk(one.head + other.head)
        if one.tokens is None:
            joint = self.chunk(one.head + other.head)
            if joint.tokens is None:
                return ChunkMap(joint.head, other.tokens, other.tail)
            return ChunkMap(joint.head, joint.tokens + self.count(joint.tail) + other.tokens, other.tail)
        if other.tokens is None:
            joint = self.chunk(one.tail + other.head)
            if joint.tokens is None:
                return ChunkMap(one.head, one.tokens, joint.head)
            return ChunkMap(one.head, one.tokens + self.count(joint.head) + joint.tokens, joint.tail)
        return ChunkMap(one.head, one.tokens + self.count(one.tail + other.head) + other.tokens, other.tail)

    def total(self, found: ChunkMap) -> int:
        """The tokens of a whole text, from its map."""
        return self.count(found.head) + (found.tokens or 0) + self.count(found.tail)


def prefix_scan(maps: list[ChunkMap], compose: Callable[[ChunkMap, ChunkMap], ChunkMap]) -> list[ChunkMap]:
    """For each chunk, the map of all chunks up to it, in a logarithmic number of steps."""
    reach = 1
    while reach < len(maps):
        maps = maps[:reach] + [compose(*pair) for pair in zip(maps, maps[reach:])]
        reach *= 2
    return maps


_counters = lru_cache(maxsize=1)(TokenCounter)


def counter(path: str) -> TokenCounter:
    """One machine per process and file, so that tasks share what it remembers."""
    remember_only("token counts", _counters.cache_clear)
    return _counters(path)


def default_model() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_CHUNK = pa.schema(
    [("doc_id", pa.int64()), ("digest", pa.string()), ("n_bytes", pa.int64()), ("number", pa.int64()), ("chunk", pa.string())]
)
MAP = "head string, tokens bigint, tail string"
_MAP = pa.struct([("head", pa.string()), ("tokens", pa.int64()), ("tail", pa.string())])


def _count(model: str) -> Callable:
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = counter(model)
        for batch in texts:
            yield pa.array([machine.count(machine.written(text.as_py())) for text in batch], pa.int64())

    return count


def _cut(model: str, characters: int) -> Callable:
    """Cut texts, as the tokenizer reads them, into numbered chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = counter(model)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, digest, n_bytes, text = (column[row].as_py() for column in batch.columns)
                written = machine.written(text)
                for number, at in enumerate(range(0, len(written), characters)):
                    values = doc_id, digest, n_bytes, number, written[at : at + characters]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value], field.type) for value, field in zip(values, _CHUNK, strict=True)], schema=_CHUNK
                    )

    return cut


def _map(model: str) -> Callable:
    def read(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = counter(model)
        for batch in chunks:
            yield pa.array([machine.chunk(chunk.as_py())._asdict() for chunk in batch], _MAP)

    return read


def _scan(model: str) -> Callable:
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = counter(model)
        for batch in texts:
            scans = (prefix_scan([ChunkMap(**chunk) for chunk in maps.as_py()], machine.compose) for maps in batch)
            yield pa.array([[machine.total(found) for found in text] for text in scans], pa.list_(pa.int64()))

    return scan


def token_counts(docs: DataFrame, model: str | None = None, chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """The number of tokens of every text, without begin, end or other special tokens.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``tokens_by_chunk``: the tokens of the text
    up to the end of each of its chunks, so that a long text can be divided by tokens. Null counts as
    empty and has no tokens. There is one row for each row of ``docs``, repeated ones and those
    without doc_id included; an empty table gives none.
    """
    model = model or default_model()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    is_long = F.length("text") >= chunk_characters
    count = F.arrow_udf(_count(model), "bigint")
    short = rows.where(~is_long).select("doc_id", "n_bytes", count("text").alias("n_tokens"))
    short = short.withColumn("tokens_by_chunk", F.array("n_tokens"))

    chunks = rows.where(is_long).select("doc_id", F.sha2("text", 256).alias("digest"), "n_bytes", "text")
    chunks = chunks.mapInArrow(_cut(model, chunk_characters), "doc_id bigint, digest string, n_bytes bigint, number bigint, chunk string")
    key = ["doc_id", "digest", "n_bytes"]
    maps = chunks.repartition(*key, "number").withColumn("map", F.arrow_udf(_map(model), f"struct<{MAP}>")("chunk"))
    # equal rows have equal chunks, of which one is enough
    maps = maps.groupBy(*key, "number").agg(F.any_value("map").alias("map"), F.count(F.lit(1)).alias("copies"))
    joined = maps.groupBy(*key, "copies").agg(F.array_sort(F.collect_list(F.struct("number", "map"))).alias("maps"))
    scan = F.arrow_udf(_scan(model), "array<bigint>")
    joined = joined.withColumn("tokens_by_chunk", scan("maps.map"))
    copies = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return short.unionByName(
        copies.select("doc_id", "n_bytes", F.element_at("tokens_by_chunk", -1).alias("n_tokens"), "tokens_by_chunk")
    )
