"""Repair of damaged conversations by the cheapest edits.

The turns of a good conversation begin with at most one system turn and then
alternate between user and assistant, ending with the assistant.  Every turn
is kept (``K``), given the role that is due (``R``, 2), or deleted (``D``,
3), and empty turns are inserted where one is missing (``I``, 2).  Blank and
repeated turns must be deleted; a truncated turn that stays costs 1.  The
letters of a conversation's edits in order are its audit.  Of equally cheap
audits the one that sorts first is taken.

A conversation is in one of four states: nothing yet, or the role of its last
turn.  The edits are found by divide and conquer: four forward costs, one a
state, and four backward costs meet in the middle of the turns; the cheapest
crossing is taken, and both halves are solved in the same way.  So no table
over all turns is kept.  Audits that reach the middle in different states
never begin alike to their end, so their order there settles every tie, and
the forward costs carry that order along.

Turns are spread over tasks by conversation and turn, so a very long
conversation is read by many; what meets in one task is one byte a turn, the
size of the audit itself.  The repaired text of a conversation passes through
one task in order, a batch at a time.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted turn, or one that is given the role that is due, in each state.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
INSERTED, REROLED, DELETED = 2, 2, 3
#: What ends a conversation well in each state.
ENDINGS = ("", "II", "I", "")
SOUND, BLANK, REPEATED, TRUNCATED = range(4)
FAR = 1 << 60
ROLE_OF = bytes(code >> 2 for code in range(256))
FAULT_OF = bytes(code & 3 for code in range(256))
LEGAL = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
ROWS_AT_ONCE, BYTES_AT_ONCE = 10_000, 16 << 20

SEGMENT_FIELDS = [("known", pa.bool_()), ("first", pa.int64()), ("digest", pa.binary()), ("least", pa.int64()),
                  ("last", pa.int64()), ("numbers", pa.int64()), ("codes", pa.binary())]
AUDIT_FIELDS = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
                ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]
TURN_FIELDS = [("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
DIGEST_FIELDS = [("digest", pa.string())]


@lru_cache(None)
def turn_edits(code: int) -> list[list[tuple[int, str] | None]]:
    """The cheapest ``(cost, letters)`` that take one turn from each state to each other state.

    ``code`` is four times the turn's role (a state, or 0 for any other role) plus its fault.
    """
    role, fault = divmod(code, 4)
    best = [[None] * 4 for _ in range(4)]
    for state in range(4):
        at = state
        for inserted in range(4):
            ways = [(at, DELETED, "D")]
            if fault in (SOUND, TRUNCATED):
                ways.append((DUE[at], REROLED + (fault == TRUNCATED), "R"))
                if role == DUE[at] or (role, at) == (SYSTEM, START):
                    ways.append((role, int(fault == TRUNCATED), "K"))
            for after, cost, letter in ways:
                way = (cost + inserted * INSERTED, "I" * inserted + letter)
                best[state][after] = min(way, best[state][after] or way)
            at = DUE[at]
    return best


@lru_cache(1 << 16)
def forward(costs: tuple, code: int) -> tuple[tuple, int]:
    """``(cost, order of the audit)`` by state after one more turn, and the least cost, which is taken off."""
    edits, reached = turn_edits(code), []
    for after in range(4):
        reached.append(min(((costs[state][0] + edits[state][after][0], costs[state][1], edits[state][after][1])
                            for state in range(4) if costs[state] and edits[state][after]), default=None))
    order = sorted(way[1:] for way in reached if way)
    least = min(way[0] for way in reached if way)
    return tuple(way and (way[0] - least, order.index(way[1:])) for way in reached), least


@lru_cache(1 << 16)
def backward(costs: tuple, code: int) -> tuple:
    """The cost still to come from each state before one more turn, less the least of them."""
    edits = turn_edits(code)
    before = [min((edits[state][after][0] + costs[after] for after in range(4) if edits[state][after]), default=FAR)
              for state in range(4)]
    least = min(before)
    return tuple(min(cost - least, FAR) for cost in before)


def _from_state(state: int) -> tuple:
    return tuple((0, 0) if state == at else None for at in range(4))


def cheapest_audit(codes: bytes) -> tuple[int, str]:
    """Cost and audit of a conversation whose turns have these codes."""
    costs, total = _from_state(START), 0
    for code in codes:
        costs, least = forward(costs, code)
        total += least
    cost, _, last = min((way[0] + INSERTED * len(ENDINGS[state]), way[1], state)
                        for state, way in enumerate(costs) if way)
    letters, waiting = [], [(0, len(codes), START, last)] if codes else []
    while waiting:
        low, high, enters, leaves = waiting.pop()
        if high - low == 1:
            letters.append(turn_edits(codes[low])[enters][leaves][1])
            continue
        middle = (low + high) // 2
        ahead, behind = _from_state(enters), tuple(0 if state == leaves else FAR for state in range(4))
        for code in codes[low:middle]:
            ahead, _ = forward(ahead, code)
        for code in reversed(codes[middle:high]):
            behind = backward(behind, code)
        _, _, crossing = min((way[0] + behind[state], way[1], state) for state, way in enumerate(ahead) if way)
        waiting += [(middle, high, crossing, leaves), (low, middle, enters, crossing)]
    return total + cost, "".join(letters) + ENDINGS[last]


_remembered_audit = lru_cache(1 << 16)(cheapest_audit)


def _described(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv_id, turn, role, text, digest, code``; a null role or text is one space."""
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    trimmed, initial = F.rtrim("text", F.lit(WHITE)), F.substring("role", 1, 1)
    fault = (F.when(trimmed == "", BLANK).when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), SOUND)
             .otherwise(TRUNCATED))
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    whole = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return rows.select("*", F.unhex(F.sha2(whole, 256)).alias("digest"), (4 * state + fault).alias("code"))


def audit_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: one row per conversation.

    ``gaps`` counts the turn numbers missing between the least and the
    greatest.  Each turn counts for its first fault only: ``blank`` without
    any character but white space, ``duplicate`` if an earlier turn has its
    role and text, ``truncated`` if it does not end in ``.``, ``!`` or
    ``?``.  ``illegal`` counts neighbours whose roles must not follow each
    other.  A role is known by its first letter; a null role or text is one
    space.  Turns go by number, nulls first; turns of the same number are put
    in a fixed order, copies together.  Null conversation ids form one
    conversation.  An empty table gives an empty result; other columns are
    ignored.
    """
    # Copies of a turn are folded before any of them is moved.
    folded = (_described(turns, conv_col, turn_col, role_col, text_col)
              .groupBy("conv_id", "turn", "digest", "code").agg(F.count("*").alias("copies"))
              .withColumn("place", F.struct(F.col("turn").isNotNull().alias("known"), "turn")))
    first = folded.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(
        F.min("place").alias("_first"))
    marked = folded.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")))
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    placed = (marked.select("conv_id", "turn", "digest", "code", "copies", (F.col("place") > F.col("_first")).alias("again"))
              .repartitionByRange(*order).sortWithinPartitions(*order))
    segments = _per_conversation(placed, SEGMENT_FIELDS, lambda conv_id, rows: [_segment(rows)])
    gathered = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*[name for name, _ in SEGMENT_FIELDS]))).alias("segments"))
    return _per_conversation(gathered, AUDIT_FIELDS, lambda conv_id, rows: [_audit(segments) for segments, in rows])


def repaired_turns(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, position, edit, role, text``: the turns that remain after repair.

    ``audits`` is what ``audit_conversations`` gives for the same rows.
    ``position`` counts from 0; ``edit`` is ``K``, ``R`` or ``I``.  The turns
    of a conversation come in order from one partition.  A conversation of
    which nothing remains has no rows.
    """
    described = _described(turns, conv_col, turn_col, role_col, text_col)
    headed = described.select("conv_id", F.lit(True).alias("is_turn"), "turn", "digest", "role", "text").unionByName(
        audits.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                      F.lit(b"").alias("digest"), F.lit("").alias("role"), F.col("audit").alias("text")))
    placed = (headed.repartition("conv_id")
              .sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "digest")
              .select("conv_id", "role", "text"))
    return _per_conversation(placed, TURN_FIELDS, lambda conv_id, rows: _edited(next(rows)[1], rows))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, digest``: SHA-256 of each conversation's ``role:text`` lines, as ``repaired_turns`` orders them."""
    return _per_conversation(repaired.select("conv_id", "role", "text"), DIGEST_FIELDS,
                             lambda conv_id, rows: [(_digest(rows),)])


def _per_conversation(rows: DataFrame, fields: list[tuple[str, pa.DataType]], work) -> DataFrame:
    """Apply ``work(conv_id, rows)`` to each run of rows with the same ``conv_id``, the first column.

    Both the rows given to ``work`` and those it returns lack that column.
    They are read and written a batch at a time.
    """
    names = {pa.bool_(): "boolean", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    schema = ", ".join([f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"]
                       + [f"{name} {names[kind]}" for name, kind in fields])

    def run(batches):
        id_type = []

        def read():
            for batch in batches:
                id_type[:] = [batch.schema.field(0).type]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def write(made):
            kinds = id_type + [kind for _, kind in fields]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*made), kinds)],
                                              names=["conv_id", *[name for name, _ in fields]])

        made, size = [], 0
        for conv_id, own in groupby(read(), key=lambda row: row[0]):
            for row in work(conv_id, (values[1:] for values in own)):
                made.append((conv_id, *row))
                size += len(row[-1])
                if len(made) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                    yield write(made)
                    made, size = [], 0
        if made:
            yield write(made)

    return rows.mapInArrow(run, schema)


def _segment(turns) -> tuple:
    """The turns of a conversation that one task holds: a byte for each, and what their numbers tell."""
    start, least, last, numbers, codes = None, None, None, 0, bytearray()
    for turn, digest, code, copies, again in turns:
        start = start or (turn is not None, turn, digest)
        least = turn if least is None else least
        numbers += turn is not None and turn != last
        last = turn
        repeated = code if code & 3 == BLANK else code & ~3 | REPEATED
        codes.append(repeated if again else code)
        codes.extend(bytes([repeated]) * (copies - 1))
    return *start, least, last, numbers, bytes(codes)


def _audit(segments: list[dict]) -> tuple:
    codes = b"".join(segment["codes"] for segment in segments)
    numbered, gaps = [segment for segment in segments if segment["last"] is not None], 0
    if numbered:
        distinct = sum(segment["numbers"] for segment in numbered)
        distinct -= sum(a["last"] == b["least"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["last"] - numbered[0]["least"] + 1 - distinct
    faults, roles = codes.translate(FAULT_OF), codes.translate(ROLE_OF)
    illegal = max(len(codes) - 1, 0) - sum(roles.count(bytes(pair)) for pair in LEGAL)
    cost, audit = (_remembered_audit if len(codes) <= 64 else cheapest_audit)(codes)
    return gaps, faults.count(BLANK), faults.count(REPEATED), faults.count(TRUNCATED), illegal, cost, audit


def _edited(audit: str, turns):
    """``position, edit, role, text`` of the turns that an audit leaves."""
    state, position = START, 0
    for letter in audit:
        role, text = (None, "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = STATES[role[0]] if letter == "K" else DUE[state]
        yield position, letter, role if letter == "K" else ROLES[state], text
        position += 1


def _digest(turns) -> str:
    digest, between = hashlib.sha256(), ""
    for role, text in turns:
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return digest.hexdigest()
