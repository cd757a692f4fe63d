"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from reelflow.llm.conversation_repair import MUST_GO, Tables, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, step int, _id int"
SOUND = re.compile(r"(s?(ua)+)?")
RANDOM = random.Random(7)


def cheapest(turns):
    """Cost, letters and roles of the cheapest edits, by a search over costs, then letters.

    ``turns`` has initials, whether a turn has to go, and whether it breaks off.
    """
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters, roles
        if (at, roles) in seen or len(roles) > len(turns) + 3 or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        seen.add((at, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 3, letters + "I", at, roles + role))
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(queue, (cost + 3 * truncated, letters + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + 3 * truncated, letters + "R", at + 1, roles + role))


@pytest.fixture(scope="module")
def tables():
    return Tables()


def test_edits_equal_a_search_over_all_edits(tables):
    for _ in range(3000):
        symbols = bytes(RANDOM.choices(range(MUST_GO + 1), weights=[2, 6, 6, 1, 1, 2, 2, 1, 2], k=RANDOM.randint(0, 9)))
        turns = [("sua?"[s % 4], s == MUST_GO, 4 <= s < MUST_GO) for s in symbols]
        assert tables.repair(symbols) == cheapest(turns)[:2], list(symbols)


def test_long_conversation(tables):
    assert tables.repair(bytes([1, 2] * 50_000 + [1])) == (3, "K" * 100_001 + "I")


TEXTS = ["Fine.", "Really? \n", "no end", "", " \t", "ok!", None, "Fine."]


def brute_report(rows):
    rows = sorted(((turn, role or "", text or "") for _, turn, role, text, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults, turns = set(), [0] * 4, []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\r\x0b\x0c")
        fault = 1 if not stripped else 2 if (role, text) in seen else 3 if stripped[-1] not in ".!?" else 0
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role[:1], fault in (1, 2), fault == 3))
    cost, letters, roles = cheapest(turns)
    left, names, lines = iter(rows), iter(roles), []
    for letter in letters:
        _, role, text = (None, "", "") if letter == "I" else next(left)
        if letter != "D":
            kept = next(names)
            lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[kept]}:{text}")
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [role for role, *_ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return gaps, *faults[1:], illegal, cost, hashlib.sha256("\n".join(lines).encode()).hexdigest(), letters


def test_report_equals_brute_force(spark):
    rows = []
    for n in range(60):
        for turn in range(RANDOM.randint(1, 8)):
            role = RANDOM.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((n or None, RANDOM.choice([turn, turn, 3 * turn, None]), role, RANDOM.choice([*TEXTS, f"Text {turn}."]), 1, 2))
    names = spark.createDataFrame([(n or None,) for n in range(62)] * 2, "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in repair_report(spark.createDataFrame(rows, SCHEMA), names).collect()}
    assert len(found) == 62
    for key, report in found.items():
        assert report == brute_report([row for row in rows if row[0] == key]), key


def test_repaired_turns_are_sound(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", "Still me."), (2, 0, "tool", "x"), (3, 0, "assistant", "long words. " * 50_000)]
    found = repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "step").collect()
    first = [(r.edit, r.role, r.text) for r in found if r.conv_id == 1]
    assert first == [("K", "user", "Hi."), ("D", "user", "Hi."), ("R", "assistant", "Still me.")]
    assert [(r.edit, r.role) for r in found if r.conv_id == 2] == [("D", "tool")]
    assert [(r.edit, r.role, len(r.text)) for r in found if r.conv_id == 3] == [("I", "user", 0), ("K", "assistant", 600_000)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0 == repaired_turns(empty).count()
