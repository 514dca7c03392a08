"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits: bit ``b`` is set when more than half of the
document's word shingles have bit ``b`` set in their XXH64 value.  Documents
whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form one component.

Finding the links:

1. Equal fingerprints are folded into one row, whatever their number.
2. Fingerprints meet only in cells that share ``blocks - max_bits`` of
   ``blocks`` bit blocks.  A pair within ``max_bits`` bits shares at least one
   cell, so no link is lost.  A crowded cell is cut into parts, and every two
   parts meet in a task of their own.
3. Each task tabulates the Hamming distance of its fingerprints to fixed
   reference fingerprints.  By the triangle inequality two fingerprints whose
   rows of the table differ by more than ``max_bits`` anywhere are further
   apart than that, so such pairs are discarded; survivors are verified.
4. A task emits one link per fingerprint to the root of its local group, not
   every pair, and the links are contracted to components.

More blocks mean longer cell keys and fewer chance meetings, at the price of
more cells per fingerprint; raise ``blocks`` for tens of millions of distinct
fingerprints.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerflow.llm.components import LocalUnion, component_ids
from tickerflow.session import durable

SEED = 42
HASHES_AT_ONCE = 1 << 18
PAIRS_AT_ONCE = 1 << 21
CELL_PART = 2048
#: Reference fingerprints of the distance tables: alternating runs of 1 to 32 bits, and their shifts.
PIVOTS = np.array([0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
                   0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6666666666666666, 0x3C3C3C3C3C3C3C3C,
                   0x0FF00FF00FF00FF0, 0x00FFFF0000FFFF00, 0x0000FFFFFFFF0000, 0x0000000000000000], np.uint64)


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle: int = 4, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """``id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a signed long.  Null and empty texts have fingerprint
    zero, which is linked like any other; a text with fewer than ``shingle``
    words has one shingle of all its words.  ``component_id`` is the least
    id reachable by links; null ids take part and are never the least.
    An empty table gives an empty result; other columns are ignored.
    """
    prints = durable(fingerprints(docs, id_col, text_col, shingle))
    distinct = prints.select("fingerprint").distinct()
    found = component_ids(prints.select("id", F.col("fingerprint").alias("node")),
                          near_links(distinct, max_bits, blocks))
    return prints.join(found, prints["fingerprint"] == found["node"]).select("id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4) -> DataFrame:
    """``id, fingerprint`` of every row's whole text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = StructType([rows.schema["id"], StructField("fingerprint", LongType())])

    def run(batches):
        for batch in batches:
            prints = fingerprint_texts(batch.column(1).to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["id", "fingerprint"])

    return rows.mapInArrow(run, schema)


def fingerprint_texts(texts: list[bytes | None], shingle: int = 4) -> np.ndarray:
    """Unsigned 64-bit fingerprints of UTF-8 texts; words are split at ASCII white space."""
    ones = np.zeros((len(texts), 8, 8), np.int64)
    totals = np.zeros(len(texts), np.int64)
    waiting, size = [], 0
    for i, text in enumerate(texts):
        words = (text or b"").lower().split()
        if not words:
            continue
        width = min(shingle, len(words))
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
        left = totals[i] = len(words) - width + 1
        while left:
            part = np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64, min(left, HASHES_AT_ONCE))
            left -= len(part)
            size += len(part)
            waiting.append((i, part))
            if size >= HASHES_AT_ONCE:
                _count_bits(waiting, ones)
                waiting, size = [], 0
    if waiting:
        _count_bits(waiting, ones)
    majority = 2 * ones > totals[:, None, None]
    return np.packbits(majority, axis=2, bitorder="little").reshape(-1).view("<u8")


def _count_bits(waiting: list[tuple[int, np.ndarray]], ones: np.ndarray) -> None:
    """Add each document's set bits to ``ones[document, byte, bit]``.

    Eight bits are counted at once in the byte lanes of a word, over runs of
    at most 255 hashes so that no lane overflows.
    """
    owners = np.array([i for i, _ in waiting])
    sizes = np.array([len(part) for _, part in waiting])
    hashes = np.concatenate([part for _, part in waiting])
    runs = -(-sizes // 255)
    first_run = np.concatenate([[0], np.cumsum(runs)[:-1]])
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * within
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        summed = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        ones[owners, :, bit] += np.add.reduceat(summed.astype(np.int64), first_run, axis=0)


def near_links(distinct: DataFrame, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """``src, dst``: links that join all ``fingerprint`` rows within ``max_bits`` bits into components."""
    blocks = blocks or max_bits + 2
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in shared)
             for shared in combinations(range(blocks), blocks - max_bits)]
    signed = [int(np.uint64(m).astype(np.int64)) for m in masks]
    cells = distinct.select("fingerprint", F.posexplode(
        F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("masks", "cell"))
    crowds = cells.groupBy("masks", "cell").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / CELL_PART).cast("int")
    met = (cells.join(crowds, ["masks", "cell"])
           .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
           .groupBy("masks", "cell", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
           .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def run(batches):
        for batch in batches:
            members = batch.column(0)
            values, place = np.unique(members.values.to_numpy().view(np.uint64), return_inverse=True)
            union = _link_cells(values, place, members.offsets.to_numpy(), max_bits)
            src, dst = union.spanning()
            yield pa.RecordBatch.from_arrays([pa.array(values[src].view(np.int64)), pa.array(values[dst].view(np.int64))],
                                             names=["src", "dst"])

    return met.mapInArrow(run, "src long, dst long")


def _link_cells(values: np.ndarray, place: np.ndarray, offsets: np.ndarray, max_bits: int) -> LocalUnion:
    """Compare the members of each cell; ``place`` indexes ``values`` and ``offsets`` bounds the cells."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    union = LocalUnion(len(values))
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        cells = place[offsets[:-1][sizes == size][:, None] + np.arange(size)]
        for left, right in _pairs(cells):
            apart = union.root[left] != union.root[right]
            left, right = left[apart], right[apart]
            for pivot in range(len(PIVOTS)):
                near = np.abs(table[left, pivot] - table[right, pivot]) <= max_bits
                left, right = left[near], right[near]
            close = np.bitwise_count(values[left] ^ values[right]) <= max_bits
            union.link(left[close], right[close])
    return union


def _pairs(cells: np.ndarray):
    """Every two members of each row of ``cells``, in arrays of bounded length."""
    count, size = cells.shape
    for gap in range(1, size):
        for start in range(0, count, max(1, PAIRS_AT_ONCE // (size - gap))):
            some = cells[start:start + max(1, PAIRS_AT_ONCE // (size - gap))]
            yield some[:, gap:].ravel(), some[:, :-gap].ravel()
