"""Conversation repair against a plain search over all edits, on turns made up for the tests."""

import functools
import hashlib
import random

from tickerflow.llm import conversations

WHITE = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_audit(turns):
    """Faults and cheapest audit of ``(role, text)`` turns in order, by trying every edit from the end."""
    faults, seen = [], set()
    for role, text in turns:
        core = text.strip(WHITE)
        faults.append("b" if not core else "d" if (role, text) in seen else "t" if core[-1] not in ".!?" else "")
        seen.add((role, text))

    @functools.cache
    def best(i, state, inserted=0):
        ways = [(0, "")] if i == len(turns) and state in ("", "a") else []
        if inserted < 3:
            cost, audit = best(i, NEXT[state], inserted + 1)
            ways.append((cost + 2, "I" + audit))
        if i < len(turns):
            cost, audit = best(i + 1, state)
            ways.append((cost + 3, "D" + audit))
            if faults[i] not in ("b", "d"):
                cost, audit = best(i + 1, NEXT[state])
                ways.append((cost + 2 + (faults[i] == "t"), "R" + audit))
                initial = turns[i][0][:1]
                if initial == NEXT[state] or (initial, state) == ("s", ""):
                    cost, audit = best(i + 1, initial)
                    ways.append((cost + (faults[i] == "t"), "K" + audit))
        return min(ways, default=(10 ** 9, ""))

    return faults, *best(0, "")


def test_audits_match_a_search_over_all_edits():
    made = random.Random(4)
    for _ in range(400):
        codes = bytes(made.choice(range(16)) for _ in range(made.randrange(12)))
        roles, endings = ["tool", "system", "user", "assistant"], [".", "", None, "x"]
        turns, faults = [], []
        for number, code in enumerate(codes):
            role, fault = divmod(code, 4)
            text = f"{number}{endings[fault]}" if fault in (0, 3) else " "
            turns.append((roles[role], text))
            faults.append(["", "b", "b", "t"][fault])
        found, cost, audit = plain_audit(tuple(turns))
        assert found == faults
        assert conversations.cheapest_audit(codes) == (cost, audit)


def test_very_long_conversations_are_repaired():
    codes = bytes([4 * conversations.USER, 4 * conversations.ASSISTANT] * 3000 + [4 * conversations.SYSTEM])
    assert conversations.cheapest_audit(codes) == (3, "K" * 6000 + "D")
    assert conversations.cheapest_audit(bytes([1] * 5000)) == (15000, "D" * 5000)


def conversation_rows():
    return [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (1, 5, "user", "More"),
            (1, 6, "user", "More"), (1, 7, "assistant", " \n"), (2, None, None, None), (2, 3, "tool", "Done!"),
            (2, 3, "tool", "Done!"), (3, 9, "assistant", "x" * 200_000 + "é."), (None, 1, "user", "Lost."),
            (None, 2, "assistant", "Found."), (4, None, "user", ""), (5, 1, "", "No role.")]


def test_tables_are_audited_and_repaired(spark):
    rows = conversation_rows()
    frame = spark.createDataFrame([(*row, "clash") for row in rows], TURNS).repartition(5)
    audits = conversations.audit_conversations(frame)
    found = {row["conv_id"]: row for row in audits.collect()}
    repaired = conversations.repaired_turns(frame, audits)
    digests = {row["conv_id"]: row["digest"] for row in conversations.transcript_digests(repaired).collect()}
    assert audits.count() == len(found) == 6
    assert [found[1][name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [2, 1, 1, 1, 1]
    assert (found[2]["gaps"], found[2]["blank"], found[2]["duplicate"], found[4]["gaps"]) == (0, 1, 1, 0)
    for conv_id, row in found.items():
        turns = [(role or " ", " " if text is None else text) for conv, _, role, text in rows if conv == conv_id]
        faults, cost, audit = plain_audit(tuple(turns))
        assert (row["cost"], row["audit"]) == (cost, audit)
        lines, state, left = [], "", iter(turns)
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(left)
            if letter != "D":
                state = role[0] if letter == "K" else NEXT[state]
                name = role if letter == "K" else {"u": "user", "a": "assistant"}[state]
                lines.append(f"{name}:{text}")
        expected = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        assert digests.get(conv_id) == expected


def test_a_conversation_split_over_tasks_is_whole(spark):
    rows = [(7, turn, "user" if turn % 2 == 0 else "assistant", f"Turn {turn // 4 * 4 if turn % 4 == 2 else turn}.", "")
            for turn in range(3000)]
    audits = conversations.audit_conversations(spark.createDataFrame(rows, TURNS).repartition(7))
    found = audits.first()
    _, cost, audit = plain_audit_of_repeats(3000)
    assert (found["gaps"], found["duplicate"], found["illegal"]) == (0, 750, 0)
    assert (found["cost"], found["audit"]) == (cost, audit)


def plain_audit_of_repeats(count):
    """Every third of four turns repeats the first: it is deleted and an empty user turn takes its place, or both go."""
    codes = bytes(4 * (conversations.USER if turn % 2 == 0 else conversations.ASSISTANT)
                  + (conversations.REPEATED if turn % 4 == 2 else 0) for turn in range(count))
    return None, *conversations.cheapest_audit(codes)


def test_empty_tables(spark):
    frame = spark.createDataFrame([], TURNS)
    audits = conversations.audit_conversations(frame)
    assert audits.count() == 0
    assert conversations.transcript_digests(conversations.repaired_turns(frame, audits)).count() == 0
