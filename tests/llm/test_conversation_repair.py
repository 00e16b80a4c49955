"""Conversation repair against a search over all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from ticketledger.llm import conversation_repair
from ticketledger.llm.conversation_repair import Costs, conversation_digests, repair_conversations, repair_strings

SCHEMA = "conv_id long, turn long, role string, text string, at string, audit int"


def search(turns):
    """(cost, audit, repaired turns) of the cheapest repair, by Dijkstra's algorithm over (cost, audit). turns: (role, text, fault)."""
    heap, count, done = [(0, "", 0, 0, "", ())], itertools.count(1), set()
    while True:
        cost, audit, _, i, roles, out = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        tail = (i, roles[-1:])
        if tail in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(tail)
        push = lambda c, a, j, r, t: heapq.heappush(heap, (cost + c, audit + a, next(count), j, roles + r[:1], out + (((r, t),) if r else ())))
        for role in ("user", "assistant"):
            push(5, "I", i, role, "")
        if i < len(turns):
            role, text, fault = turns[i]
            push(2, "D", i + 1, "", "")
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                push(more, "K", i + 1, role or "?", text)
                for new in ("user", "assistant"):
                    push(1 + more, "R", i + 1, new, text)


def expected(rows):
    """All results for one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "none" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for known, t, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = search(turns)
    faults = [f for *_, f in turns]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), digest


def made_up(rng, longest=9):
    text = lambda: rng.choice(["Yes.", "Yes.", "No!", "Why?  ", "and then", " \t\n", "", None, "Überall. ", "ok."])
    turns = range(rng.randint(1, longest))
    return [(rng.choice([t, t, t, t + 2, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), text()) for t in turns]


@pytest.mark.parametrize("piece_bits,places", [(16, 1 << 16), (2, 3)])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, monkeypatch, piece_bits, places):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)
    rng = random.Random(places)
    chats = {i: made_up(rng) for i in range(250)} | {None: made_up(rng)}
    rows = [(i, *turn, "x", 1) for i, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(6))
    want = {i: expected(turns) for i, turns in chats.items()}
    got = {r[0]: tuple(r)[1:] for r in repaired.conversations.collect()}
    assert got == {i: w for i, (w, _) in want.items()}
    digests = {r[0]: r[1] for r in conversation_digests(repaired.turns).collect()}
    assert digests == {i: d for i, (_, d) in want.items() if d}


def test_long_conversations_are_read_piece_by_piece(monkeypatch):
    rng = random.Random(8)
    strings = ["", "I", *("".join(rng.choice("EFIJMNGHKLOPAB") for _ in range(n)) for n in (5, 60, 61, 700, 3000))]
    whole = repair_strings(strings)
    monkeypatch.setattr(conversation_repair, "RANKED_PLACES", 64)
    assert repair_strings(strings) == whole
    assert len(Costs().letter) == 1 and all(len(a.replace("I", "")) == len(s) for s, (_, a) in zip(strings, whole))


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.conversations.collect() == [] and repaired.turns.collect() == []
