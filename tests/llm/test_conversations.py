"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

import numpy as np
import pytest

from launchlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, at int"
DAMAGED = [("", "blank"), (" \t\n", "blank"), (None, "blank"), ("Who?", ""), ("Who? \n", ""), ("It is", "truncated"), ("Yes!", ""), ("No.  ", "truncated")]


def naive(turns):
    """(faults by kind, cost, audit, repaired turns) of sorted turns, by trying every edit at every point."""
    faults, seen = [], set()
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, initials, inserted=0):
        """Cheapest edits behind a repaired start, of which the last two initials matter."""
        options = [(0, "")] if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials) else []
        grown = lambda r: re.sub("^(s?)(ua)+(?=ua|u$)", r"\1", initials + r)
        allowed = lambda r: re.fullmatch("s?(ua)*u?", initials + r)
        for r in "ua" if inserted < 3 else "":
            if allowed(r):
                options += [(c + 2, "I" + a) for c, a in [best(i, grown(r), inserted + 1)]]
        if i < len(turns):
            cut = faults[i] == "truncated"
            options += [(c + 3, "D" + a) for c, a in [best(i + 1, initials)]]
            if faults[i] not in ("blank", "duplicate"):
                own = turns[i][0][:1]
                if own and own in "sua" and allowed(own):
                    options += [(c + cut, "K" + a) for c, a in [best(i + 1, grown(own))]]
                options += [(c + 2 + cut, "R" + a) for r in "ua" if allowed(r) for c, a in [best(i + 1, grown(r))]]
        return min(options, default=(10 ** 6, ""))

    cost, audit = best(0, "")
    rows, out = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            due = "assistant" if out and out[-1][0][0] == "u" else "user"
            out.append((role if edit == "K" else due, text))
    return faults, cost, audit, out


def made_up(seed, conversations_, longest):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations_):
        for t in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            rows.append((c, None if rng.random() < .05 else t + rng.randint(0, 1) * 20, role, rng.choice(DAMAGED)[0] if rng.random() < .6 else f"Number {rng.randint(0, 4)}.", "x", 7))
    return rows


@pytest.mark.parametrize("block", [50_000, 3])
def test_repairs_are_cheapest_and_first(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "TURNS_AT_ONCE", block)
    by_id, rows = {}, made_up(block, 150, 7)
    rows.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    rows = [r for k, r in enumerate(rows) if k == 0 or r[:2] != rows[k - 1][:2]]  # the order of equal numbers is tested below
    for r in rows:
        by_id.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    if block == 3:  # ranks in small parts, without Python workers that would not see the small block
        for turns in by_id.values():
            faults, cost, audit, _ = naive(turns)
            initials = np.array([("sua" + (r or "x")[0]).index((r or "x")[0]) for r, _ in turns])
            gone, cut = np.isin(faults, ["blank", "duplicate"]), np.array(faults) == "truncated"
            assert conversations.audits_of([len(turns)], np.minimum(initials, 3), gone, cut) == ([cost], [audit])
        return
    report = {r.conv_id: r for r in conversations.repair_report(frame).collect()}
    repaired = {}
    for r in conversations.repaired_turns(frame, conversations.audit_conversations(frame)).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == by_id.keys()
    for i, turns in by_id.items():
        faults, cost, audit, out = naive(turns)
        got = report[i]
        assert (got.cost, got.audit, repaired.get(i, [])) == (cost, audit, out), turns
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [(a[0][:1] + b[0][:1]) for a, b in zip(turns, turns[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        numbers = [r[1] for r in rows if r[0] == i and r[1] is not None]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_equal_numbers_and_missing_ids(spark):
    rows = [(None, 1, "user", "Hi.", "", 0), (None, 1, "assistant", "Yes.", "", 0), (None, 1, "user", "Hi.", "", 0), (5, None, None, None, "", 0)]
    got = {r.conv_id: r for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Equal numbers: the assistant's turn comes first, then the user's twice.
    assert (got[None].duplicate, got[None].audit, got[None].cost) == (1, "IKKDI", 7)
    assert (got[5].blank, got[5].audit, got[5].cost) == (1, "D", 3)
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversation_in_one_piece_and_in_parts(monkeypatch):
    rng = np.random.default_rng(2)
    turns = rng.integers(0, 4, 5000), rng.random(5000) < .1, rng.random(5000) < .2
    whole = conversations.audits_of([5000], *turns)
    monkeypatch.setattr(conversations, "TURNS_AT_ONCE", 64)
    assert conversations.audits_of([5000], *turns) == whole
