"""Repairing the turn structure of conversations with as few edits as possible.

A repaired conversation is empty, or alternates between user and assistant after at most one system turn, and ends
with the assistant. Turns can be kept (K), given the role that is due (R), deleted (D), and an empty turn can be
inserted (I); blank and repeated turns must go. Dynamic programming gives the least cost from every point of a
conversation to its end. The audit, one letter for each edit, is the first in ASCII order among the cheapest: points
on cheapest ways are ranked by their next 1, 2, 4, ... letters, with a pointer to where these letters lead. Each
ranking comes from the one before, so long conversations take few steps. Equal ranks mean equal audits, so an audit
that many conversations share is read out once, through the pointers.

Turns are sorted and streamed; a task keeps about 100 bytes for each turn of the conversation at hand, never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved
from .workers import ship_package

LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: The first letters of the known roles; others have the code after them.
INITIALS = "sua"
OTHER = len(INITIALS)
#: Where a repaired conversation can stand: at its start, or behind a system, user or assistant turn. For each place,
#: the one that a due turn (user or assistant) leads to, and the one that keeping a turn leads to, by initial.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = np.array([USER, USER, ASSISTANT, USER])
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
#: Initials that may follow one another.
FOLLOWS = np.zeros((4, 4), bool)
FOLLOWS[[0, 1, 2], [1, 2, 1]] = True
#: Turns whose audits are ranked together.
TURNS_AT_ONCE = 50_000
FAR = 1 << 30

SPACE = r"[\x20\x09-\x0D]"


def edit_costs(initials: np.ndarray, forced: np.ndarray, truncated: np.ndarray) -> np.ndarray:
    """The least cost to the end from every place before each turn, and behind the last: one row of four for each."""
    out = array("i", (0, 2 * INSERT_COST, INSERT_COST, 0))
    start, system, user, assistant = out
    for role, gone, cut in zip(initials[::-1].tolist(), forced[::-1].tolist(), truncated[::-1].tolist()):
        a, b, c, d = start + DELETE_COST, system + DELETE_COST, user + DELETE_COST, assistant + DELETE_COST
        if not gone:
            cut *= TRUNCATED_COST
            to_user, to_assistant = user + cut + (role != 1) * REROLE_COST, assistant + cut + (role != 2) * REROLE_COST
            a, b, c, d = min(a, to_user), min(b, to_user), min(c, to_assistant), min(d, to_user)
            if role == 0:
                a = min(a, system + cut)
        user, assistant = min(c, d + INSERT_COST), min(d, c + INSERT_COST)
        start, system = min(a, user + INSERT_COST), min(b, user + INSERT_COST)
        out.extend((start, system, user, assistant))
    return np.frombuffer(out, np.int32).reshape(-1, 4)[::-1]


def cheapest_arcs(costs: np.ndarray, initials: np.ndarray, forced: np.ndarray, truncated: np.ndarray) -> np.ndarray:
    """For each point (4 * turn + place) and letter, the point that this edit leads to on a cheapest way, else -1.

    ``costs`` has one row for each turn and one behind the last turn of each conversation, where ``initials`` is -1.
    """
    n = len(costs)
    turn, place = np.repeat(np.arange(n), 4), np.tile(np.arange(4), n)
    here, role = costs.ravel(), initials[turn]
    after = np.append(costs[1:], np.full((1, 4), FAR, np.int32), axis=0)
    cut, stays, there = truncated[turn] * TRUNCATED_COST, (role >= 0) & ~forced[turn], role >= 0
    due, kept = DUE[place], KEPT[place, role]
    arcs = np.full((4 * n, 4), -1)
    for letter, open_, cost, to in (
        (DELETE, there, DELETE_COST + after[turn, place], 4 * (turn + 1) + place),
        (INSERT, True, INSERT_COST + costs[turn, due], 4 * turn + due),
        (KEEP, stays & (kept >= 0), cut + after[turn, kept], 4 * (turn + 1) + kept),
        (REROLE, stays, REROLE_COST + cut + after[turn, due], 4 * (turn + 1) + due),
    ):
        arcs[:, letter] = np.where(open_ & (here == cost), to, -1)
    return arcs


def least_audits(arcs: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The first audit in ASCII order from each start to a point without arcs, and that point."""
    points = np.arange(len(arcs))
    letter = np.where((arcs >= 0).any(1), (arcs >= 0).argmax(1), -1)
    jump = np.where(letter >= 0, arcs[points, letter], points)
    rank, jumps = letter + 1, [jump]
    while (letter[jump] >= 0).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)
    _, chosen, audit_of = np.unique(rank[starts], return_index=True, return_inverse=True)
    at, owner = starts[chosen], np.arange(len(chosen))
    at, owner = at[letter[at] >= 0], owner[letter[at] >= 0]
    for step in reversed(jumps[:-1]):
        at, owner = np.stack([at, step[at]], 1).ravel(), np.repeat(owner, 2)
        at, owner = at[letter[at] >= 0], owner[letter[at] >= 0]
    text, ends = LETTERS[letter[at]].tobytes(), np.cumsum(np.bincount(owner, minlength=len(chosen))).tolist()
    audits = [text[a:b] for a, b in zip([0, *ends], ends)]
    return [audits[k] for k in audit_of.tolist()], jumps[-1][starts]


def audits_of(sizes: list[int], initials: np.ndarray, forced: np.ndarray, truncated: np.ndarray) -> tuple[list[int], list[str]]:
    """Cost and audit of consecutive conversations, given their numbers of turns.

    A letter leads from a point to one other point only, so the least audit of a very long conversation is that of
    its parts in order; they are ranked one after another.
    """
    costs, audits, block, held = [], [], [], 0

    def rank_block() -> None:
        table = [np.concatenate(c) for c in zip(*block)]
        first = np.cumsum([0, *(len(b[0]) for b in block[:-1])]) * 4
        audits.extend(a.decode() for a in least_audits(cheapest_arcs(*table), first)[0])
        block.clear()

    ends = np.cumsum(sizes).tolist()
    for a, b in zip([0, *ends], ends):
        turns = initials[a:b], forced[a:b], truncated[a:b]
        cost = edit_costs(*turns)
        costs.append(int(cost[0, START]))
        padded = np.append(turns[0], -1), np.append(turns[1], False), np.append(turns[2], False)
        if b - a > TURNS_AT_ONCE:
            if block:
                rank_block()
            audits.append(_in_parts(cost, *padded))
            held = 0
            continue
        block.append((cost, *padded))
        held += b - a + 1
        if held > TURNS_AT_ONCE:
            rank_block()
            held = 0
    if block:
        rank_block()
    return costs, audits


def _in_parts(costs: np.ndarray, initials: np.ndarray, forced: np.ndarray, truncated: np.ndarray) -> str:
    text, place = [], START
    for a in range(0, len(costs), TURNS_AT_ONCE):
        part = slice(a, a + TURNS_AT_ONCE + 1)
        arcs = cheapest_arcs(costs[part], initials[part], forced[part], truncated[part])
        if a + TURNS_AT_ONCE + 1 < len(costs):
            arcs[-4:] = -1  # the next part goes on from here
        audits, ends = least_audits(arcs, np.array([place]))
        text.append(audits[0])
        place = int(ends[0]) % 4
        if a + TURNS_AT_ONCE + 1 >= len(costs):
            break
    return b"".join(text).decode()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _report(table: pa.Table) -> pa.RecordBatch:
    """One row for each of the whole conversations in ``table``, whose turns are in order."""
    column = {c: table[c].to_numpy() for c in ("at", "initial", "blank", "cut", "text_1", "text_2")}
    first = np.flatnonzero(column["at"] == 1)
    sizes = np.diff(np.append(first, len(table)))
    conversation = np.repeat(np.arange(len(first)), sizes)
    order = np.lexsort((column["at"], column["text_2"], column["text_1"], conversation))
    same = np.ones(len(table), bool)
    for key in (conversation, column["text_1"], column["text_2"]):
        same[1:] &= key[order][1:] == key[order][:-1]
    same[:1] = False
    seen = np.empty(len(table), bool)
    seen[order] = same
    blank = column["blank"].astype(bool)
    seen &= ~blank
    cut = column["cut"].astype(bool) & ~blank & ~seen
    initials = column["initial"].astype(np.int64)
    illegal = np.append(~FOLLOWS[initials[:-1], initials[1:]] & (conversation[1:] == conversation[:-1]), False)
    known = table["turn"].is_valid().to_numpy()
    turn, owner = table["turn"].fill_null(0).to_numpy()[known], conversation[known]
    gaps = np.zeros(len(first), np.int64)
    if len(turn):
        opens = np.append(True, owner[1:] != owner[:-1])
        new = opens | np.append(True, turn[1:] != turn[:-1])
        begin = np.flatnonzero(opens)
        last = np.append(begin[1:], len(turn)) - 1
        gaps[owner[begin]] = turn[last] - turn[begin] + 1 - np.add.reduceat(new.astype(np.int64), begin)
    total = lambda flags: np.bincount(conversation, flags, len(first)).astype(np.int64)
    costs, audits = audits_of(sizes.tolist(), initials, blank | seen, cut)
    values = [gaps, total(blank), total(seen), total(cut), total(illegal), np.array(costs, np.int64), audits]
    return pa.RecordBatch.from_arrays([table["conv_id"].take(pa.array(first)).combine_chunks(), *map(pa.array, values)], ["conv_id", *COUNTS, "audit"])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to one row for each conversation."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["at"].to_numpy() == 1)
        if len(starts) and sum(map(len, held)) + starts[-1] >= TURNS_AT_ONCE:
            whole = pa.Table.from_batches([*held, batch.slice(0, int(starts[-1]))])
            if len(whole):
                yield _report(whole)
            held, batch = [], batch.slice(int(starts[-1]))
        held.append(batch)
    if sum(map(len, held)):
        yield _report(pa.Table.from_batches(held))


def _turns(conversations: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                                F.xxhash64(role, text).alias("text_1"))


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_1")]


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit), one row for each ``conv_id``.

    Turns are taken by ``turn``, those without one first; turns with the same number are taken by role and a digest of
    the text. A turn counts for its first fault: blank (no visible character), duplicate (role and text seen earlier)
    or truncated (its last visible character doesn't end a sentence). ``gaps`` are missing numbers, ``illegal``
    neighbours whose roles may not follow one another. A null role or text is an empty one; a null ``conv_id`` is a
    conversation of its own. Other columns are not used.
    """
    ship_package(conversations.sparkSession)
    initial = F.when(F.col("role") == "", OTHER)
    for code, letter in enumerate(INITIALS):
        initial = initial.when(F.col("role").startswith(letter), code)
    rows = _turns(conversations).select(
        "conv_id", "turn", "role", "text_1", F.xxhash64(F.lit(1), "text", "role").alias("text_2"), initial.otherwise(OTHER).cast("int").alias("initial"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).cast("int").alias("blank"), (~F.col("text").rlike(rf"[.!?]{SPACE}*\z")).cast("int").alias("cut"))
    numbered = rows.withColumn("at", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_in_order()))).drop("role")
    kind = conversations.schema["conv_id"].dataType
    return numbered.mapInArrow(_reports, f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple]]]:
    """For every batch the type of its ids and the repaired turns (conv_id, edit, role, text); a row without an edit
    opens each conversation."""
    audit, at, last = "", 0, ""
    due = lambda: "assistant" if last[:1] == "u" else "user"
    for batch in batches:
        out = []
        for conv_id, opens, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if opens:
                audit, at, last = text, 0, ""
                out.append((conv_id, None, None, None))
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    last = role if edit == "K" else due()
                    out.append((conv_id, edit, last, text))
            while audit[at:at + 1] == "I":
                at, last = at + 1, due()
                out.append((conv_id, "I", last, ""))
        yield batch.schema.field(0).type, out


def _with_audits(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's audit, then its turns in order, so that one pass can apply it."""
    turns = _turns(conversations).withColumn("opens", F.lit(False))
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).cast("long").alias("text_1"), F.lit(True).alias("opens"))
    return turns.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("opens"), *_in_order()).select("conv_id", "opens", "role", "text")


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, edit): the conversations after the edits of :func:`audit_conversations`, with turns
    numbered from 0."""
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for id_type, rows in _replay(batches):
            out = []
            for conv_id, edit, role, text in rows:
                turn = 0 if edit is None else turn + 1
                if edit:
                    out.append((conv_id, turn - 1, role, text, edit))
            ids, *others = zip(*out) if out else [[]] * 5
            types = pa.int64(), pa.string(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, others, types)], ["conv_id", "turn", "role", "text", "edit"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return _with_audits(conversations, audits).mapInArrow(turns, f"conv_id {kind}, turn long, role string, text string, edit string")


def _digests(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], id_type), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def repaired_checksums(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the SHA-256 of each repaired conversation, written as ``role:text`` lines."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, between, id_type = None, None, b"", pa.null()
        for id_type, rows in _replay(batches):
            out = []
            for conv_id, edit, role, text in rows:
                if edit:
                    state.update(between + f"{role}:{text}".encode())
                    between = b"\n"
                else:
                    if state:
                        out.append((current, state.hexdigest()))
                    state, current, between = hashlib.sha256(), conv_id, b""
            yield _digests(out, id_type)
        if state:
            yield _digests([(current, state.hexdigest())], id_type)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return _with_audits(conversations, audits).mapInArrow(sums, f"conv_id {kind}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The columns of :func:`audit_conversations` with the checksum of each repaired conversation."""
    audits, _ = saved(audit_conversations(conversations), "conversation-audits")
    sums = repaired_checksums(conversations, audits).withColumnRenamed("conv_id", "_id")
    return audits.join(sums, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
