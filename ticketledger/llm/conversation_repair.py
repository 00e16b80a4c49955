"""Repair of conversation structure at the least cost.

A conversation should be an optional system turn followed by user and assistant turns in
alternation, or be empty. Each turn is kept, given another role or deleted, and empty turns are inserted.
The letters of these edits, in order, are the repair's audit: D(elete), I(nsert), K(eep), R(ole changed).
Of the cheapest repairs the one with the least audit is made.

What a turn may cost depends only on its role's initial and its first fault, so a conversation is
repaired as a string of one letter per turn. A node is a place in that string and what the repaired part
ends in. First, costs to the end are found from the back; an arc is optimal if it keeps to them. Then
prefix doubling ranks the nodes by the least audit that starts there: by its first letter, then by
2, 4, 8 letters, each from the ranks and pointers of the round before. A node's optimal arcs carry different letters,
so one pointer per node is enough. Starts of equal rank share an audit, which is read off the doubled pointers once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables
from ticketledger.llm.text_columns import SPACE

ROLES = {"s": "system", "u": "user", "a": "assistant"}
FAULTS = ("none", "truncated", "blank", "duplicate")
RETURNED, TRUNCATED, DELETED, INSERTED = 1, 5, 2, 5
EDITS = "DIKR"

# What the repaired part ends in: nothing yet, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The state that a new user or assistant turn leads to.
TURN = (USER, USER, ASSISTANT, USER)
# Places in one vectorised ranking, and the longest piece of a conversation that is ranked at once.
RANKED_PLACES = 1 << 16
PIECE_BITS = 16
END = len(EDITS)


@dataclass(frozen=True)
class Repaired:
    """conversations has a row for each conversation, turns one for each turn of the repaired ones.

    conversations: id, gaps, blank, duplicate, truncated, illegal, cost, audit. turns: id, number from 0, role, text. Each
    task holds whole conversations in turns, with their rows together and in order.
    """

    conversations: DataFrame
    turns: DataFrame


def _letter(initial: int, fault: int) -> str:
    return chr(65 + 4 * initial + fault)


LETTERS = {_letter(i, f): (i, f) for i in range(4) for f in range(4)}


class Costs:
    """Costs from a place to the end by state, as a machine that reads a conversation from the back.

    Only differences between the four costs matter for what comes before, and these take few values. So each
    combination and letter is worked out once.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], int, int]] = {}
        self.letter: list[list[int]] = []
        self.jump: list[list[int]] = []
        self.end = self._add([(0, END, 0), None, None, (0, END, 0)])

    def _add(self, arcs: list) -> tuple[tuple[int, ...], int, int]:
        """Complete a place, given the best arc of each state that reads a turn or ends: (cost, letter, places and state ahead)."""
        best = [a[0] if a else 1 << 40 for a in arcs]
        for q in (USER, ASSISTANT, USER, SYSTEM, EMPTY):
            best[q] = min(best[q], INSERTED + best[TURN[q]])
        letter, jump = [], []
        for q, arc in enumerate(arcs):
            insert = (INSERTED + best[TURN[q]], EDITS.index("I"), TURN[q] - q)
            # The cheapest arc, and of these the one with the least letter.
            _, to, ahead = min(a for a in (arc, insert) if a)
            letter.append(to)
            jump.append(ahead)
        self.letter.append(letter)
        self.jump.append(jump)
        return tuple(b - min(best) for b in best), min(best), len(self.letter) - 1

    def before(self, costs: tuple[int, ...], turn: str) -> tuple[tuple[int, ...], int, int]:
        """(relative costs, what to add to them, number of the place's arcs) in front of a turn."""
        if (costs, turn) not in self.known:
            initial, fault = LETTERS[turn]
            arcs = []
            for q in range(4):
                choices = [(DELETED + costs[q], EDITS.index("D"), 4)]
                if FAULTS[fault] in ("none", "truncated"):
                    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
                    to = TURN[q]
                    choices.append((RETURNED + extra + costs[to], EDITS.index("R"), 4 + to - q))
                    if initial == to or (initial == SYSTEM and q == EMPTY):
                        choices.append((extra + costs[initial], EDITS.index("K"), 4 + initial - q))
                arcs.append(min(choices))
            self.known[costs, turn] = self._add(arcs)
        return self.known[costs, turn]


def _read(letter: np.ndarray, jump: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The audit from each start to where its path ends, and that end. Ends jump to themselves."""
    pointers, rank = [jump], letter
    while True:
        pairs = rank * (int(rank.max()) + 1) + rank[pointers[-1]]
        rank = np.unique(pairs, return_inverse=True)[1]
        further = pointers[-1][pointers[-1]]
        if np.array_equal(further, pointers[-1]):
            break
        pointers.append(further)
    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    nodes = starts[first][:, None]
    for pointer in reversed(pointers):
        nodes = np.stack([nodes, pointer[nodes]], axis=-1).reshape(len(nodes), -1)
    spelled = np.frombuffer((EDITS + " ").encode(), "S1")[letter[nodes]]
    audits = [row.tobytes().decode().rstrip() for row in spelled]
    return [audits[i] for i in same], pointers[-1][starts]


def repair_strings(strings: list[str]) -> list[tuple[int, str]]:
    """Cost and audit of each conversation, given as a string of one letter per turn."""
    costs = Costs()
    steps, totals = [], []
    for text in strings:
        ahead, total, step = costs.end
        places = [step]
        for turn in reversed(text):
            ahead, more, step = costs.before(ahead, turn)
            total += more
            places.append(step)
        steps.append(np.array(places[::-1], np.int32))
        totals.append(total + ahead[EMPTY])
    letters, jumps = np.array(costs.letter), np.array(costs.jump)

    audits = [""] * len(strings)
    order = sorted(range(len(strings)), key=lambda i: len(strings[i]))
    while order:
        # Conversations of like length are ranked together; one that is longer than that goes piece by piece.
        count = 1
        while count < len(order) and (count + 1) * len(steps[order[count]]) <= RANKED_PLACES:
            count += 1
        group, order = order[:count], order[count:]
        state, parts = np.zeros(count, np.int64), [[] for _ in group]
        for at in range(0, len(steps[group[-1]]), RANKED_PLACES):
            pieces = [steps[i][at:at + RANKED_PLACES] for i in group]
            places = np.concatenate(pieces)
            size = np.array([len(p) for p in pieces])
            # Four more nodes behind each piece take the paths that leave it.
            first = 4 * (np.cumsum(size + 1) - size - 1)
            node = np.arange(4 * int((size + 1).sum()))
            letter, jump = np.full(len(node), END), node.copy()
            inner = (np.repeat(first, 4 * size) + np.arange(4 * len(places)) - np.repeat(4 * (np.cumsum(size) - size), 4 * size))
            letter[inner] = letters[places].ravel()
            jump[inner] += jumps[places].ravel()
            found, ends = _read(letter, jump, first + state)
            state = ends % 4
            for part, text in zip(parts, found):
                part.append(text)
        for i, part in zip(group, parts):
            audits[i] = "".join(part)
    return list(zip(totals, audits))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and audit of conversations, from their pieces in order."""
    initials = {ord(x): "suao"[(i - 1) % 4] for x, (i, _) in LETTERS.items()}
    of_fault = {name: [x for x, (_, f) in LETTERS.items() if FAULTS[f] == name] for name in FAULTS}
    for batch in batches:
        texts, gaps = [], []
        for pieces in batch.column(1).to_pylist():
            texts.append("".join(p["letters"] for p in pieces))
            numbered = [p for p in pieces if p["least"] is not None]
            shared = sum(a["greatest"] == b["least"] for a, b in zip(numbered, numbered[1:]))
            gaps.append(numbered[-1]["greatest"] - numbered[0]["least"] + 1 - sum(p["turns"] for p in numbered) + shared
                        if numbered else 0)
        distinct = list(set(texts))
        found = {}
        for text, (cost, audit) in zip(distinct, repair_strings(distinct)):
            legal = len(re.findall("(?=su|ua|au)", text.translate(initials)))
            found[text] = (*(sum(map(text.count, of_fault[f])) for f in ("blank", "duplicate", "truncated")),
                           len(text) - 1 - legal, cost, audit)
        rows = list(zip(*map(found.get, texts))) or [()] * 6
        yield pa.record_batch([batch.column(0), pa.array(gaps, pa.int64()), *[pa.array(r, pa.int64()) for r in rows[:5]],
                               pa.array(rows[5], pa.string())],
                              names=["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns. Each conversation's audit comes before its turns."""
    conversation, audit, at, state, number = None, "", 0, EMPTY, 0
    for batch in batches:
        out: list[tuple] = []

        def add(to: int, role: str, text: str) -> None:
            nonlocal state, number
            out.append((conversation, number, role, text))
            state, number = to, number + 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                to = TURN[state]
                add(to, ROLES["ua"[to - USER]], "")
                at += 1

        for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place < 0:
                conversation, audit, at, state, number = key, text, 0, EMPTY, 0
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    add(SYSTEM if role[0] == "s" else TURN[state], role, text)
                elif edit == "R":
                    to = TURN[state]
                    add(to, ROLES["ua"[to - USER]], text)
            insert()
        columns = list(zip(*out)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                              names=["id", "number", "role", "text"])


def _turn_letter(role: Column, end: Column, repeated: Column) -> Column:
    """One letter for a turn's initial and first fault; end is the text without trailing white space."""
    initial = F.left(role, F.lit(1))
    known = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(EMPTY)
    fault = (F.when(end == "", FAULTS.index("blank")).when(repeated, FAULTS.index("duplicate"))
             .when(F.right(end, F.lit(1)).isin(".", "!", "?"), 0).otherwise(FAULTS.index("truncated")))
    return F.char(65 + 4 * known + fault)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repaired:
    """Repair every conversation; see Repaired for what comes back.

    A turn's first fault counts: blank (white space alone), duplicate (role and text stood further up), or
    truncated (its text doesn't end in a full stop, question or exclamation mark). Deleting costs 2, a new role 1 and an inserted turn 5;
    blank and duplicate turns must go, and a truncated one that stays costs 5 more. gaps counts missing turn numbers,
    illegal neighbours whose roles don't follow each other.

    Turns are taken by number, those without one first; of the same number by role, then text. A null role or text
    counts as empty, and turns with a null id form a conversation. Other columns are ignored.
    """
    save = work_tables(turns.sparkSession, "conversations")
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        empty(role_col).alias("role"), empty(text_col).alias("text"))
    # Sorted ranges spread long conversations over tasks. at numbers the rows in this order.
    ordered = save(rows.repartitionByRange("id", "turn", "role", F.left("text", F.lit(50)))
                   .sortWithinPartitions("id", "turn", "role", "text")
                   .select("*", F.monotonically_increasing_id().alias("at"), F.xxhash64("role", "text").alias("hash"),
                           F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("end")), "ordered")
    light = ordered.select("id", "turn", "at", "hash", "end", F.left("role", F.lit(1)).alias("role"))
    repeats = save(light.where("end != ''").groupBy(F.col("id").alias("of"), "hash").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeats")
    letters = light.join(repeats.withColumnRenamed("hash", "same"),
                         F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("same")), "left").select(
        "id", "turn", "at", _turn_letter(F.col("role"), F.col("end"), F.col("at") > F.col("first")).alias("letter"))
    # A long conversation's letters meet in two steps, so no task sorts more than a piece of it.
    piece = F.array_sort(F.collect_list(F.struct("at", "letter")))
    pieces = letters.groupBy("id", F.shiftright("at", PIECE_BITS).alias("part")).agg(
        F.array_join(F.transform(piece, lambda x: x["letter"]), "").alias("letters"), F.min("turn").alias("least"),
        F.max("turn").alias("greatest"), F.size(F.collect_set("turn")).alias("turns"))
    whole = pieces.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("part", "letters", "least", "greatest", "turns"))).alias("pieces"))
    conversations = save(whole.mapInArrow(
        _summaries, "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "conversations")

    audits = conversations.select("id", F.lit(-1).cast("long").alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    edited = (ordered.select("id", "at", "role", "text").unionByName(audits)
              .repartition("id").sortWithinPartitions("id", "at")
              .mapInArrow(_edited, "id long, number long, role string, text string"))
    return Repaired(conversations.withColumnRenamed("id", id_col), edited.withColumnRenamed("id", id_col))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    started, current, digest = False, None, None
    make = lambda keys, values: pa.record_batch([pa.array(keys, pa.int64()), pa.array(values, pa.string())], names=["id", "sha256"])
    for batch in batches:
        keys, values = [], []
        for key, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if number == 0:
                if started:
                    keys.append(current)
                    values.append(digest.hexdigest())
                started, current, digest = True, key, hashlib.sha256()
            digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
        yield make(keys, values)
    if started:
        yield make([current], [digest.hexdigest()])


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id_col, sha256) of each repaired conversation's lines "role:text", from the turns of repair_conversations.

    Turns are read as they come, so a conversation needs no memory however long it is. Those without turns give no row.
    """
    return turns.select(id_col, "number", "role", "text").mapInArrow(_digests, "id long, sha256 string").withColumnRenamed("id", id_col)
