"""All conversations here are made up for the tests."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from itertools import groupby, product

import pytest

from cohortlens.llm import conversations as cv

LEGAL = re.compile("(s?(ua)+)?")


def _exact(roles, faults, moves):
    """Cheapest repair as (cost, edits): try all edits from every row and state until nothing changes."""
    n, table = len(roles), {}
    for state in (0, 3):
        table[n, state] = (0, "")
    changed = True
    while changed:
        changed = False
        for i in range(n, -1, -1):
            for state in range(4):
                options = [table[i, state]] if (i, state) in table else []
                for role in "ua":
                    if (state, role) in moves and (i, moves[state, role]) in table:
                        cost, rest = table[i, moves[state, role]]
                        options.append((cost + 5, "I" + rest))
                if i < n:
                    if (i + 1, state) in table:
                        options.append((table[i + 1, state][0] + 2, "D" + table[i + 1, state][1]))
                    for role in "sua" if faults[i] not in ("blank", "duplicate") else "":
                        nxt = (i + 1, moves.get((state, role)))
                        if nxt in table and (role != "s" or roles[i] == "s"):
                            cost = table[nxt][0] + 5 * (faults[i] == "truncated") + (role != roles[i])
                            options.append((cost, ("K" if role == roles[i] else "R") + table[nxt][1]))
                if options and min(options) != table.get((i, state)):
                    table[i, state], changed = min(options), True
    return table[0, 0]


@pytest.mark.parametrize("n", range(6))
def test_all_short_conversations(n):
    kinds = [(r, f) for r in "suat" for f in (None, "blank", "truncated")]
    for turns in (product(kinds, repeat=n) if n < 4 else list(product(kinds, repeat=n))[::97 if n == 4 else 997]):
        roles, faults = [r for r, _ in turns], [f for _, f in turns]
        assert cv.cheapest_edits("".join(roles), faults) == _exact(roles, faults, cv.MOVES), turns


def test_long_conversation():
    cost, edits = cv.cheapest_edits("ua" * 50_000 + "u", [None] * 100_001)
    assert cost == 2 and edits.count("D") == 1 and edits.count("K") == 100_000


def expected(rows):
    """Plain version of `repaired_conversations`."""
    after = {}
    for r in rows:
        conv, turn = r["conv_id"], r["turn"]
        role, text = (" " if r[c] is None else r[c] for c in ("role", "text"))
        fault = zlib.crc32(f"{conv}:{' ' if turn is None else turn}".encode()) % 20
        out = after.setdefault(conv, [])
        text = "" if fault == 1 else re.sub("[.!?]", "", text) if fault == 2 else text
        out += [(turn is not None, turn or 0, "user" if fault == 4 else role, text)] * (0 if fault == 0 else 2 if fault == 3 else 1)
    found = {}
    for conv, turns in after.items():
        turns.sort()
        faults, seen = [], set()
        for _, _, role, text in turns:
            words = re.findall(r"[^\x20\x09-\x0D]", text)
            faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                          "truncated" if words[-1] not in ".!?" else None)
            seen.add((role, text))
        numbers = [t for known, t, _, _ in turns if known]
        initials = [role[:1] for _, _, role, _ in turns]
        cost, audit = _exact(initials, faults, cv.MOVES)
        lines, left, legal = [], list(turns), ""
        for edit in audit:
            row = None if edit == "I" else left.pop(0)
            if edit != "D":
                turn = row[2][0] if edit == "K" else "a" if legal[-1:] == "u" else "u"
                legal += turn
                lines.append((row[2] if edit == "K" else {"u": "user", "a": "assistant"}[turn]) + ":" + (row[3] if row else ""))
        assert LEGAL.fullmatch(legal) and not left
        found[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                       *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                       sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                       sha256("\n".join(lines).encode()).hexdigest())
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_damaged_conversations(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").collect()
    got = {r["conv_id"]: tuple(r)[1:] for r in cv.repaired_conversations(spark, f"{data_root}/{folder}").collect()}
    assert got == expected(rows)


def test_odd_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(cv, "IN_MEMORY", 100)
    turns = spark.createDataFrame([
        (1, None, "system", "Be kind."), (1, 0, "user", "Hello there!"), (1, 1, "user", "Hello there!"), (1, 2, "tool", "x " * 500 + "."),
        (2, 5, None, None), (None, 1, "assistant", "Yes."), (None, 0, "user", "Really?"), (3, 0, "assistant", "Well.")],
        "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "'x' AS edit")
    got = {}
    for conv, rows in groupby(sorted(cv.repair_conversations(turns).collect(), key=lambda r: (str(r["conv_id"]), r["place"])),
                              lambda r: r["conv_id"]):
        got[conv] = [(r["edit"], r["role"], r["text"][:6]) for r in rows]
    assert got == {1: [("K", "system", "Be kin"), ("K", "user", "Hello "), ("R", "assistant", "x x x ")],
                   None: [("K", "user", "Really"), ("K", "assistant", "Yes.")]}
    report = {r["conv_id"]: (r["gaps"], r["duplicate"], r["audit"]) for r in cv.repair_report(turns).collect()}
    assert report == {1: (0, 1, "KKDR"), 2: (0, 0, "D"), None: (0, 0, "KK"), 3: (0, 0, "D")}
    assert cv.repair_report(turns.limit(0)).collect() == []
    turns.limit(0).write.parquet(f"{scratch_dir}/conversations.parquet")
    assert cv.repaired_conversations(spark, scratch_dir).collect() == []
