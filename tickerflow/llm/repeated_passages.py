"""Removal of passages that an earlier document already holds, by suffix sorting.

A byte goes when a string of ``width`` bytes that covers it also starts in a
document with a smaller id.

1. Every string of ``width`` bytes is sent where all equal strings meet: it
   follows the 11 bytes in it with the least hash.  Neighbouring strings
   mostly share those bytes, so they travel together as one segment, which
   is a small multiple of the text instead of ``width`` times its size.
2. A segment that a batch of documents holds more than once is sent for the
   smallest id only; the others are known to be repeated.  So a passage that
   very many documents share costs each task one copy a batch.
3. Where segments meet, those alone in their place are dropped, equal ones
   are folded, and the suffixes of the rest are sorted by bucket-pointer
   refinement: buckets of the first eight bytes are refined by the bucket that
   each suffix has further on, which doubles the depth each time, until equal
   strings of ``width`` bytes share a bucket.
4. The repeated ranges are joined to the documents and cut out.

The 11 bytes of a very common passage would gather the differing strings
around all its copies in one task.  Such places are looked for in a sample of
the documents, and their strings travel singly, dealt by their whole content.
The sample only balances the work: the result is the same for any sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.joins import join_small

ANCHOR = 11
PIECE_BYTES = 64 << 10
PART_BYTES = 16 << 20
SORT_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
SAMPLED_TEXTS = 5_000
COMMON_SHARE = 0.02
MULTIPLIERS = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: What is known of a segment; its bytes follow where ``sent`` is set, the others are repeated for certain.
HEAD = np.dtype([("id", "<i8"), ("version", "<u4"), ("start", "<u4"), ("length", "<u4"), ("key", "<u4"), ("sent", "?")])
SPAN_FIELDS = ["id", "version", "span"]


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept``: every row's text as UTF-8 bytes without its repeated passages.

    ``n_spans`` counts the runs of removed bytes and ``kept`` joins the bytes
    that remain.  A null text is empty.  A row with a null id loses nothing
    and takes nothing from others; rows with the same id take nothing from
    each other.  Ids must be whole numbers.  An empty table gives an empty
    result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    # Rows are known by their id, and by a hash of their text where an id is repeated.
    repeated = rows.groupBy("id").count().where("count > 1 and id is not null")
    text_hash = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF))
    rows = join_small(rows, repeated, ["id"], "left").select(
        "id", "text", F.when(F.col("count").isNotNull(), text_hash).otherwise(F.lit(0)).alias("version"))
    spans = (repeated_spans(rows, width).groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.collect_list("span").alias("spans")))
    joined = rows.join(spans, (F.col("id") == F.col("_id")) & (F.col("version") == F.col("_version")), "left")
    id_type = rows.schema["id"].dataType.simpleString()
    return joined.select("id", "text", "spans").mapInArrow(
        _cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_spans(rows: DataFrame, width: int) -> DataFrame:
    """``id, version, span``: byte ranges that a smaller id repeats; they may touch and overlap.

    A span is ``start * 2**32 + end``, as no text is longer than that.
    """
    texts = rows.where("id is not null").select(F.col("id").cast("long"), "version", "text")
    size, count = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    parts = -(-size // PART_BYTES) or 1
    common = common_anchors(texts, width, count)

    def send(batches):
        for batch in _smaller(batches):
            yield from _packed(batch, width, parts, common)

    def meet(table: pa.Table) -> pa.Table:
        return _repeated(table, width)

    return (texts.mapInArrow(send, "part int, segments binary").groupBy("part")
            .applyInArrow(meet, "id long, version long, span long"))


def common_anchors(texts: DataFrame, width: int, count: int) -> np.ndarray:
    """Anchors that more than ``COMMON_SHARE`` of about ``SAMPLED_TEXTS`` texts hold."""
    def anchors(batches):
        for batch in _smaller(batches):
            heads, _, keys = _split(batch, width)
            for owner in np.split(keys, np.flatnonzero(np.diff(heads["id"])) + 1):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(owner).view(np.int64))], names=["anchor"])

    sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(count, 1)), seed=1)
    least = max(20, COMMON_SHARE * min(count, SAMPLED_TEXTS))
    found = sample.mapInArrow(anchors, "anchor long").groupBy("anchor").count().where(F.col("count") > least)
    return np.array(sorted(row["anchor"] for row in found.collect()), np.int64).view(np.uint64)


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text."""
    for batch in batches:
        room = np.cumsum(pc.binary_length(batch.column(2)).to_numpy().astype(np.int64)) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(room)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def anchor_keys(data: np.ndarray, width: int) -> np.ndarray:
    """For each string of ``width`` bytes the least hash of the ``ANCHOR`` bytes at any place in it."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    hashes = words[:8 - ANCHOR] * MULTIPLIERS[0] + words[ANCHOR - 8:] * MULTIPLIERS[1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= MULTIPLIERS[2]
    hashes ^= hashes >> np.uint64(32)
    reach, places = 1, width - ANCHOR + 1
    while reach < places:
        step = min(reach, places - reach)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        reach += step
    return hashes


def _split(batch: pa.RecordBatch, width: int, common: np.ndarray | None = None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Segments that cover all strings of a batch, by ascending id: what is known of them, their bytes and anchors."""
    batch = batch.take(pc.sort_indices(batch.column(0)))
    ids, versions = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    text = batch.column(2).cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = memoryview(text.buffers()[2] or b"")[offsets[0]:offsets[-1]] if len(text) else b""
    offsets = offsets - offsets[0]
    begins, lengths, anchors = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - width + 1, PIECE_BYTES):
        keys = anchor_keys(np.frombuffer(data[start:start + PIECE_BYTES + width - 1], np.uint8), width)
        # A segment begins where the anchor changes, and where a text begins or has no full string left.
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        for edges in (offsets[:-1], offsets[1:] - width + 1):
            new[edges[(edges >= start) & (edges < start + len(keys))] - start] = True
        found = np.flatnonzero(new)
        begins.append(found + start)
        lengths.append(np.diff(np.append(found, len(keys))) + width - 1)
        anchors.append(keys[found])
    begins, lengths, anchors = map(np.concatenate, (begins, lengths, anchors))
    owner = np.searchsorted(offsets, begins, "right") - 1
    whole = begins + lengths <= offsets[np.minimum(owner + 1, len(offsets) - 1)]
    begins, lengths, anchors, owner = begins[whole], lengths[whole], anchors[whole], owner[whole]
    if common is not None and len(common):
        begins, lengths, anchors, owner = _singly(data, begins, lengths, anchors, owner, common, width)
    heads = np.zeros(len(begins), HEAD)
    heads["id"], heads["version"] = ids[owner], versions[owner]
    heads["start"], heads["length"] = begins - offsets[owner], lengths
    heads["key"] = (anchors * MULTIPLIERS[0]) >> np.uint64(40)
    data = bytes(data)
    return heads, [data[a:b] for a, b in zip(begins.tolist(), (begins + lengths).tolist())], anchors


def _singly(data, begins, lengths, anchors, owner, common, width):
    """Cut the segments with common anchors into single strings, whose keys come from their whole content."""
    crowded = np.isin(anchors, common)
    counts = lengths[crowded] - width + 1
    single = np.repeat(begins[crowded], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = np.zeros(len(single), np.uint64)
    values = np.frombuffer(data, np.uint8)
    for place in range(width):
        keys = (keys ^ values[single + place]) * MULTIPLIERS[1]
        keys ^= keys >> np.uint64(31)
    kept = ~crowded
    merged = [np.concatenate(pair) for pair in ((begins[kept], single), (lengths[kept], np.full(len(single), width)),
                                                (anchors[kept], keys), (owner[kept], np.repeat(owner[crowded], counts)))]
    order = np.argsort(merged[3], kind="stable")
    return [column[order] for column in merged]


def _packed(batch: pa.RecordBatch, width: int, parts: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The segments of a batch, packed by the part where equal strings meet."""
    heads, pieces, anchors = _split(batch, width, common)
    again = _after_another(heads["id"], pieces)
    known, first = _runs(heads[again])
    new = np.flatnonzero(~again)
    heads["sent"] = True
    heads, anchors = np.concatenate([heads[new], known]), np.concatenate([anchors[new], anchors[again][first]])
    part = (anchors & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
    order = np.lexsort((heads["id"], part))
    packer, numbers, packed = zstandard.ZstdCompressor(level=6), [], []
    for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(some):
            sent = new[some[some < len(new)]]
            numbers.append(part[some[0]])
            packed.append(packer.compress(b"".join([_flat(heads[some]), *[pieces[i] for i in sent]])))
    yield pa.RecordBatch.from_arrays([pa.array(np.array(numbers, np.int32)), pa.array(packed, pa.binary())],
                                     names=["part", "segments"])


def _runs(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments of one text that touch or overlap joined to one, and the place of the first of each."""
    order = np.lexsort((heads["start"], heads["version"], heads["id"]))
    heads = heads[order]
    ends = heads["start"] + heads["length"]
    apart = (np.diff(heads["id"]) != 0) | (np.diff(heads["version"]) != 0) | (heads["start"][1:] > ends[:-1])
    first = np.flatnonzero(np.concatenate([[True], apart])[:len(heads)])
    runs = heads[first]
    runs["length"] = ends[np.append(first[1:], len(heads))[:len(first)] - 1] - runs["start"]
    return runs, order[first]


def _flat(heads: np.ndarray) -> bytes:
    """Heads column by column, equal bytes of all rows together and ids as steps, which packs well."""
    steps = heads.copy()
    steps["id"] = np.diff(heads["id"], prepend=0)
    columns = [np.ascontiguousarray(steps[name]).view(np.uint8).reshape(len(heads), -1).T.tobytes() for name in HEAD.names]
    return b"".join([len(heads).to_bytes(8, "little"), *columns])


def _unflat(data: bytes) -> tuple[np.ndarray, bytes]:
    """The heads at the beginning of ``data``, and the rest."""
    heads, at = np.empty(int.from_bytes(data[:8], "little"), HEAD), 8
    for name in HEAD.names:
        kind = HEAD[name]
        planes = np.frombuffer(data, np.uint8, len(heads) * kind.itemsize, at).reshape(kind.itemsize, -1)
        heads[name] = np.ascontiguousarray(planes.T).view(kind).reshape(-1)
        at += planes.size
    heads["id"] = np.cumsum(heads["id"])
    return heads, data[at:]


def _after_another(ids: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Whether an equal piece has a smaller id; ``ids`` ascend."""
    first = np.fromiter(map({}.setdefault, pieces, range(len(pieces))), np.int64, len(pieces))
    return ids[first] < ids


def _repeated(table: pa.Table, width: int) -> pa.Table:
    """The ranges of one part's segments that a smaller id repeats."""
    heads, texts = [], []
    for packed in table["segments"]:
        head, text = _unflat(zstandard.ZstdDecompressor().decompress(packed.as_py()))
        heads.append(head)
        texts.append(text)
    heads, text = np.concatenate(heads), b"".join(texts)
    del texts
    spans, heads = [_span_columns(heads[~heads["sent"]])], heads[heads["sent"]]
    ends = np.cumsum(heads["length"], dtype=np.int64)
    # Only segments whose anchor another id holds too are looked at.
    shared = _shared(heads)
    shared = shared[np.argsort(heads["id"][shared], kind="stable")]
    heads, ends = heads[shared], ends[shared]
    pieces = [text[a:b] for a, b in zip((ends - heads["length"]).tolist(), ends.tolist())]
    again = _after_another(heads["id"], pieces)
    spans.append(_span_columns(heads[again]))
    left = np.flatnonzero(~again)
    left = left[_shared(heads[left])]
    left = left[np.argsort(heads["key"][left], kind="stable")]
    keys = heads["key"][left]
    # Runs of about SORT_BYTES that never part segments with the same key.
    room = (np.cumsum(heads["length"][left], dtype=np.int64) // SORT_BYTES)[np.searchsorted(keys, keys)]
    for some in np.split(left, np.flatnonzero(np.diff(room)) + 1):
        if len(some):
            spans.append(_repeated_strings(heads[some], [pieces[i] for i in some], width))
    return pa.table([np.concatenate(column).astype(np.int64) for column in zip(*spans)], names=SPAN_FIELDS)


def _span_columns(heads: np.ndarray) -> tuple:
    start = heads["start"].astype(np.int64)
    return heads["id"], heads["version"], start << 32 | start + heads["length"]


def _shared(heads: np.ndarray) -> np.ndarray:
    """Places of the segments whose key occurs with more than one id."""
    if not len(heads):
        return np.zeros(0, int)
    order = np.argsort(heads["key"], kind="stable")
    keys, ids = heads["key"][order], heads["id"][order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
    return order[np.repeat(several, np.diff(np.append(starts, len(order))))]


def _repeated_strings(heads: np.ndarray, pieces: list[bytes], width: int) -> tuple:
    """Ranges of the pieces covered by strings of ``width`` bytes that a piece with a smaller id holds too."""
    data, begins, owner, whole = _laid_out(heads, pieces, width)
    # Most pieces share only their anchor: those without a string whose hash occurs twice are not sorted.
    hopeful = np.unique(owner[_hash_occurs_twice(data, whole, width)])
    heads, pieces = heads[hopeful], [pieces[i] for i in hopeful]
    data, begins, owner, whole = _laid_out(heads, pieces, width)
    members, buckets = equal_strings(data, width)
    members, buckets = members[whole[members]], buckets[whole[members]]
    repeated = np.zeros(len(data) + 2, bool)
    if len(members):
        ids = heads["id"][owner[members]]
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.append(starts, len(ids))))
        repeated[members[ids > least] + 1] = True
    first, after = np.flatnonzero(repeated[1:] != repeated[:-1]).reshape(-1, 2).T
    own = owner[first]
    start = heads["start"][own] + first - begins[own]
    return heads["id"][own], heads["version"][own], start << 32 | start + (after - first) + width - 1


def _laid_out(heads: np.ndarray, pieces: list[bytes], width: int) -> tuple:
    """The pieces end to end, where each begins, whose every byte is, and where a whole string begins."""
    data, lengths = np.frombuffer(b"".join(pieces), np.uint8), heads["length"].astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(heads)), lengths)
    return data, begins, owner, np.arange(len(data)) <= (begins + lengths - width)[owner]


def _hash_occurs_twice(data: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Places of strings whose hash may occur more than once; equal strings are all among them."""
    words = data.astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] | words[step:] << np.uint64(8 * step)
    count = len(data) - width + 1
    hashes = np.zeros(count, np.uint64)
    for at in [*range(0, width - 8, 8), width - 8]:
        hashes = (hashes ^ words[at:at + count]) * MULTIPLIERS[at % 3]
        hashes ^= hashes >> np.uint64(31)
    places = np.flatnonzero(whole)
    hashes = hashes[places]
    ordered = np.sort(hashes)
    twice = np.zeros(1 << 22, bool)
    twice[ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(42)] = True
    return places[twice[hashes >> np.uint64(42)]]


def equal_strings(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``width`` bytes, 8 or more, occur more than once, by bucket, and their buckets.

    Bytes after the end count as zeros.  A bucket is named by its first slot
    in the order of suffixes, so names stay valid while others are refined.
    """
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        words = words[:-step] << np.uint64(8 * step) | words[step:]
    keys, order = words[:len(data)], np.arange(len(data))
    bucket, slots = np.zeros(len(data) + width, np.int64), np.arange(len(data))
    depth = 8
    while True:
        sort = np.argsort(keys, kind="stable")
        keys = keys[sort]
        order[slots] = order[slots][sort]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        sizes = np.diff(np.append(starts, len(keys)))
        bucket[order[slots]] = np.repeat(slots[starts], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if depth == width:
            return order[slots], bucket[order[slots]]
        step = min(depth, width - depth)
        keys = bucket[order[slots]] << 32 | bucket[order[slots] + step]
        depth += step


def _cut(batches):
    """Cut the repeated ranges out of every text."""
    for batch in batches:
        made = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            kept, at, removed, runs = [], 0, 0, 0
            for start, end in (divmod(span, 1 << 32) for span in sorted(spans or ())):
                if start > at or not runs:
                    kept.append(text[at:start])
                    runs += 1
                    at = start
                removed += max(end - at, 0)
                at = max(at, end)
            kept.append(text[at:])
            made.append((len(text), removed, runs, b"".join(kept)))
        columns = zip(*made) if made else ([],) * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
