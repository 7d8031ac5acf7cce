"""Conversation repair against a search through all edits, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from wardstar.llm import turn_repair
from wardstar.llm.turn_repair import fingerprints, repaired

SCHEMA = "conv_id long, turn long, role string, text string, cost string, row int"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
WORDS = {"u": "user", "a": "assistant"}


def expected(rows: list[tuple]) -> tuple:
    """Report and repaired turns of one conversation: edits are tried by rising cost, then alphabet."""
    rows = [(t, r or "", x or "") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        fitting = [r for r in WORDS if (last, r) in FOLLOWS]
        for r in fitting:
            heapq.heappush(heap, (cost + 5, audit + "I", i, r, (*out, (None, WORDS[r], ""))))
        if i < len(rows):
            turn, role, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                kept = cost + 5 * (faults[i] != "")
                if (last, role[:1]) in FOLLOWS:
                    heapq.heappush(heap, (kept, audit + "K", i + 1, role[:1], (*out, (turn, role, text))))
                for r in fitting:
                    heapq.heappush(heap, (kept + 1, audit + "R", i + 1, r, (*out, (turn, WORDS[r], text))))
    turns, roles = [r[0] for r in rows if r[0] is not None], [r[1][:1] for r in rows]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), list(out)


@pytest.mark.parametrize("block_bits", [1, 10])
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    rng = random.Random(block_bits)
    conversations = {
        k: [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(["Hi.", "No", "Yes! ", " \n", None, "Why?", "So."])) for _ in range(rng.randrange(1, 11))]
        for k in range(60)
    }
    conversations[None] = [(1, "user", "Who?"), (2, "assistant", "Me.")]
    df = spark.createDataFrame([(k, *r, "x", 1) for k, rows in conversations.items() for r in rows], SCHEMA).repartition(4)
    report, turns = repaired(df)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    parts: dict = {k: [] for k in conversations}
    for r in sorted(turns.collect(), key=lambda r: r.position):
        assert r.position == len(parts[r.conv_id])
        parts[r.conv_id].append((r.turn, r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in fingerprints(turns).collect()}
    for k, rows in conversations.items():
        summary, out = expected(rows)
        assert (found[k], parts[k]) == (summary, out), rows
        assert digests.get(k, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in out).encode()).hexdigest()


def test_one_conversation_with_thousands_of_turns(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(5000) if k != 2500]
    report, turns = repaired(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(7))
    (row,) = report.collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 2, "K" * 2499 + "D" + "K" * 2499)
    assert turns.count() == 4998


def test_no_conversations(spark):
    report, turns = repaired(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == fingerprints(turns).count() == 0
