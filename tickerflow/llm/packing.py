"""Packing tokenized documents into fixed-length sequences by minimum bin slack.

Each sequence is filled by the combination of available lengths, around the
longest one left, that leaves the least slack; a subset-sum table kept as
bits of an integer finds it.  Only the count of pieces per length matters
for that, and there are at most ``capacity`` lengths, so the plan is made
from a histogram of fixed size, and one combination serves as many sequences
as the counts allow.  Pieces then find their place in the plan by their rank
among the pieces of the same length, in parallel.
"""

from __future__ import annotations

import os
import zlib
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tickerflow.llm.words import WordCache
from tickerflow.session import durable

END_OF_DOCUMENT = 0
PIECES_AT_ONCE = 20_000
#: First UTF-8 byte of the common combining marks.  The tokenizer ignores case, but joins letters with marks before
#: it lowers them, and some letters have a joined form in lower case only.
MARKS = b"\xcc"
#: The merges name each byte by a character: visible ones of Latin-1 by themselves, the others in order from U+0100 on.
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Token ids of texts as packed 32-bit integers.

    The tokenizer drops white space and never joins text across it, so words
    (runs without ASCII white space) can be encoded apart and remembered; so
    can a full stop or comma after a letter.  It only lowers words of
    Latin-1 letters and never splits them, so they go to its merges directly.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.known = WordCache(self._encode_word)

    def _encode_word(self, word: bytes) -> bytes:
        if word.endswith((b".", b",")) and word[-2:-1].isalpha():
            return self.known[word[:-1]] + self.known[word[-1:]]
        text = word.decode()
        if text.isalpha() and max(text) <= "\xff":
            names = text.lower().encode().decode("latin-1").translate(BYTE_NAMES)
            return array("I", [token.id for token in self.merges.tokenize(names)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        if MARKS not in text:
            text = text.lower()
        return b"".join(map(self.known.__getitem__, text.split()))


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer: str) -> WordTokenizer:
    """The tokenizer of this Python process, so that its tasks share the words they have seen."""
    return WordTokenizer(tokenizer)


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's ids and an end mark, cut into pieces of at most ``capacity`` ids.

    ``part`` and ``place`` number the pieces of equal length within a task.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = rows.selectExpr("id", "0 piece", "0L start", "0L length", "0L ids_crc32", "0 part", "0L place").schema

    def run(batches):
        words, end = shared_tokenizer(tokenizer.value), np.uint32(END_OF_DOCUMENT).tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)

        def batch_of(owners, found, ids):
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owners)), *(pa.array(column, kind) for column, kind in zip(
                    zip(*found), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())))],
                names=schema.names)

        for batch in batches:
            owners, found = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = words.encode(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    owners.append(i)
                    found.append((piece, at // 4, length, zlib.crc32(own), part, int(seen[length])))
                    seen[length] += 1
                if len(found) >= PIECES_AT_ONCE:
                    yield batch_of(owners, found, batch.column(0))
                    owners, found = [], []
            if found:
                yield batch_of(owners, found, batch.column(0))

    return rows.mapInArrow(run, schema)


def fullest_combination(counts: np.ndarray, room: int) -> dict[int, int]:
    """How often to take each length so that the sum is the largest one not over ``room``.

    ``counts[length]`` pieces of a length are available.  Bit ``s`` of the
    table is set when the sum ``s`` can be reached.
    """
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1]:
        length, left, times = int(length), min(int(counts[length]), room // int(length)), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & within
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


@dataclass
class PackingPlan:
    """For each length, runs of ranks with the sequences and offsets that they fill.

    Run ``r`` serves pieces of length ``length[r]`` from rank ``rank[r]`` on:
    ``each[r]`` pieces a sequence, from ``sequence[r]`` and ``offset[r]`` on.
    """

    length: np.ndarray
    rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of pieces given by length and rank."""
        scale = int(max(self.rank.max(initial=0), ranks.max(initial=0))) + 1
        run = np.searchsorted(self.length * scale + self.rank, lengths * scale + ranks, side="right") - 1
        group, slot = np.divmod(ranks - self.rank[run], self.each[run])
        return self.sequence[run] + group, self.offset[run] + slot * lengths


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Fill sequences of ``len(counts) - 1`` ids from ``counts[length]`` pieces of each length."""
    capacity, counts = len(counts) - 1, counts.astype(np.int64).copy()
    used, runs, sequence = np.zeros_like(counts), [], 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            taken = fullest_combination(counts, capacity - longest)
            counts[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            times = min(int(counts[length]) // each for length, each in taken.items())
            offset = 0
            for length, each in sorted(taken.items(), reverse=True):
                runs.append((length, int(used[length]), each, sequence, offset))
                counts[length] -= each * times
                used[length] += each * times
                offset += each * length
            sequence += times
    return PackingPlan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is one piece that holds the end mark alone.  Only
    documents longer than ``capacity`` are cut.  Repeated rows are packed
    each; an empty table gives no rows.  ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = durable(document_pieces(docs, path, capacity, id_col, text_col))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("count"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("count").alias("count")).collect():
        counts[row["length"]] = row["count"]
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(per_part.select("length", "part", before.alias("before")), ["length", "part"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    schema = ranked.selectExpr("id", "piece", "start", "length", "ids_crc32", "0L sequence_id", "0L offset").schema

    def run(batches):
        for batch in batches:
            sequence, offset = plan.value.place(batch.column(3).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=schema.names)

    return ranked.mapInArrow(run, schema)
