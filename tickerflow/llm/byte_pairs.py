"""Byte-level BPE by a lazily built finite-state transducer, and streaming decoding.

Reading a word byte by byte, the last token of every prefix is known: it is
the one token that ends there and may follow the last token of the prefix
before it.  A state of the transducer is the longest end of the bytes read
that begins a token, so there are no more states than beginnings of tokens;
states and transitions are built when a text first needs them.  Tokens are
emitted once all prefixes that a longer token may still continue share them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import re
from array import array
from collections.abc import Iterable
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.words import WordCache

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")
KNOWN_PAIRS = 1_000_000
LOOKAHEAD = 4096
IDS_AT_ONCE = 1 << 16


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class State:
    """The longest end of the bytes read that begins a token, and the tokens that end here.

    ``ends`` lists ``(token, size, fits)``, the longest token first; ``fits``
    remembers which tokens this one may follow.
    """

    __slots__ = ("text", "ends", "next")

    def __init__(self, text: bytes, ends: list[tuple[int, int, dict[int, bool]]]):
        self.text, self.ends = text, ends
        self.next: dict[int, State] = {}


class Transducer:
    """Encodes single words (matches of the split pattern) by ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = list(map(len, self.tokens))
        self.starts = {token[:k] for token in ranks for k in range(1, len(token) + 1)}
        self.halves: dict[int, tuple[int, int]] = {}
        self._reset()

    def _reset(self) -> None:
        self.start = State(b"", [])
        self.states = {b"": self.start}
        self.fits: dict[int, dict[int, bool]] = {}
        self.known_pairs = 0

    def merge(self, word: bytes, parts_left: int = 1) -> list[int]:
        """Join the adjacent pair of least rank again and again: the definition, for single tokens."""
        parts = [word[k:k + 1] for k in range(len(word))]
        while len(parts) > parts_left:
            ranked = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            least = min(ranked)
            if least == len(self.tokens):
                break
            k = ranked.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[part] for part in parts]

    def _made_of(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge gives ``token``."""
        known = self.halves.get(token)
        if known is None:
            known = self.halves[token] = tuple(self.merge(self.tokens[token], 2))
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves them apart; ``left`` is -1 at the start of a word.

        The merges are undone from the last one back.  Whenever two tokens
        touch at the border, they must not merge before one of them is used
        up by its own side; of equal ranks the left one merges first.
        """
        if left < 0:
            return True
        tokens, ranks = self.tokens, self.ranks
        left_used = right_used = len(tokens)
        while True:
            joined = ranks.get(tokens[left] + tokens[right])
            if joined is not None and joined < left_used and joined <= right_used:
                return False
            left_made = left if len(tokens[left]) > 1 else -1
            right_made = right if len(tokens[right]) > 1 else -1
            if left_made > right_made:
                left_used, left = left, self._made_of(left)[1]
            elif right_made >= 0:
                right_used, right = right, self._made_of(right)[0]
            else:
                return True

    def step(self, state: State, byte: int) -> State:
        """The state after one more byte, built when first needed."""
        text = state.text + bytes((byte,))
        while text not in self.starts:
            text = text[1:]
        after = self.states.get(text)
        if after is None:
            ends = [self.ranks[text[k:]] for k in range(len(text)) if text[k:] in self.ranks]
            after = self.states[text] = State(
                text, [(token, self.sizes[token], self.fits.setdefault(token, {})) for token in ends])
        state.next[byte] = after
        return after

    def encode(self, word: bytes) -> list[int]:
        """The ids of a word; a word that is itself a token has that id."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        if self.known_pairs > KNOWN_PAIRS:
            self._reset()
        ids, state, last = [], self.start, [-1]
        for byte in word:
            state = state.next.get(byte) or self.step(state, byte)
            for token, size, fits in state.ends:
                before = last[-size]
                fit = fits.get(before)
                if fit is None:
                    fit = fits[before] = self.may_follow(before, token)
                    self.known_pairs += 1
                if fit:
                    break
            last.append(token)
            if len(last) > LOOKAHEAD:
                final = self._shared_place(last, len(state.text))
                ids += self._path(last, final)
                last = last[final:]
        return ids + self._path(last, len(last) - 1)

    def _path(self, last: list[int], place: int) -> list[int]:
        """The tokens up to a place, from the last token of every prefix; ``last[0]`` is emitted already."""
        path = []
        while place:
            path.append(last[place])
            place -= self.sizes[last[place]]
        return path[::-1]

    def _shared_place(self, last: list[int], reach: int) -> int:
        """The last place that the paths to all of the last ``reach`` places and to the end go through."""
        places = set(range(len(last) - 1 - reach, len(last)))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - self.sizes[last[place]])
        return places.pop()


@contextmanager
def no_cycle_collection():
    """Spare Python's cycle collector the many small, acyclic objects of a transducer."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class TextEncoder:
    """Encodes whole texts; ids of recent words are kept as packed 32-bit integers.

    A text without two white space characters in a row is cut before every
    blank and around every line break, where no match of the split pattern
    can reach across; any other text is encoded match by match.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.matches = regex.compile(PATTERN).findall
        self.known = WordCache(self._encode_part)

    def _encode_part(self, part: str) -> bytes:
        words = self.matches(part)
        if len(words) > 1:
            return b"".join(map(self.known.__getitem__, words))
        return array("I", self.transducer.encode(part.encode())).tobytes() if words else b""

    def encode(self, text: str) -> np.ndarray:
        if "\0" in text or DOUBLE_SPACE.search(text):
            parts = self.matches(text)
        else:
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32)


@lru_cache(maxsize=1)
def shared_encoder(ranks: bytes) -> TextEncoder:
    """The encoder of this Python process, so that its tasks share what was learned of words."""
    return TextEncoder(read_ranks(ranks))


class StreamingDecoder:
    """Turns ids that arrive in parts into text, holding back bytes of an unfinished character."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)


def encode_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, ids array<int>`` of every row's whole text; null and empty texts have no ids.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder
    ``TOKENIZER_DIR``.
    """
    ranks = _shared_ranks(docs, ranks_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        encoder = shared_encoder(ranks.value)
        for batch in batches:
            with no_cycle_collection():
                ids = [encoder.encode(t or "").astype(np.int32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["id", "ids"])

    return rows.mapInArrow(run, rows.selectExpr("id", "array(0) ids").schema)


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``id, text`` from rows of ``id, ids``; null ids give an empty text."""
    ranks = _shared_ranks(encoded, ranks_path)

    def run(batches):
        tokens = Transducer(read_ranks(ranks.value)).tokens
        for batch in batches:
            texts = [StreamingDecoder(tokens).feed(ids or [], last=True) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select("id", "ids").mapInArrow(run, encoded.selectExpr("id", "'' text").schema)


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256``: encode every text, decode its ids, and hash both.

    Ids are hashed as decimals joined by commas, and decoded text as UTF-8.
    """
    ranks = _shared_ranks(docs, ranks_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.selectExpr("id", "0L n_tokens", "'' ids_sha256", "'' decoded_sha256").schema

    def run(batches):
        encoder = shared_encoder(ranks.value)
        tokens = encoder.transducer.tokens
        decimals = np.array([f",{k}" for k in range(len(tokens))], np.bytes_)
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                with no_cycle_collection():
                    ids = encoder.encode(text or "")
                of_ids, of_text, decoder = hashlib.sha256(), hashlib.sha256(), StreamingDecoder(tokens)
                for start in range(0, len(ids), IDS_AT_ONCE):
                    part = ids[start:start + IDS_AT_ONCE]
                    listed = decimals[part].tobytes().translate(None, b"\0")
                    of_ids.update(listed if start else listed[1:])
                    of_text.update(decoder.feed(part.tolist(), start + IDS_AT_ONCE >= len(ids)).encode())
                found.append((len(ids), of_ids.hexdigest(), of_text.hexdigest()))
            counts, ids_hashes, text_hashes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(
                ids_hashes, pa.string()), pa.array(text_hashes, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)


def _shared_ranks(df: DataFrame, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
