"""Linkage of contact cards: altered copies of real rows are added, and their originals have to be found again."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from ticketledger.operators.linkage import same_person
from ticketledger.sources import tables
from tests.oracle import tables_in


def altered(card: dict, other: dict, kind: str, rng: random.Random) -> dict:
    """A made-up card: a slip and an emptied field, a relative, or a namesake of the given one."""
    out = dict(card)
    if kind == "copy":
        name = list(card["full_name"])
        at = rng.choice([i for i, c in enumerate(name) if c.isalpha()])
        name[at] = rng.choice("abcdefghijklmnopqrstuvwxyz")
        out["full_name"] = "".join(name)
        out[rng.choice(["email", "phone", "postcode", "born_on"])] = None
    elif kind == "relative":
        first, last = other["full_name"].split(" ", 1)[0].strip(","), card["full_name"]
        last = last.split(",")[0] if "," in last else last.split(" ", 1)[-1]
        out |= {"full_name": f"{first} {last}", "email": other["email"], "born_on": other["born_on"]}
    else:
        out |= {c: other[c] for c in ("email", "phone", "postcode", "born_on")}
    return out


@pytest.mark.parametrize("folder,share", [("sf0.01", 0.05), ("sf0.1", 0.01)])
def test_altered_copies_are_found_and_relatives_left_apart(spark, data_root, folder, share):
    data_dir = tables_in(data_root, folder)
    cards = pq.read_table(f"{data_dir}/{tables.CONTACTS}.parquet").to_pylist()
    rng = random.Random(3)
    whole = [c for c in cards if c["full_name"] and " " in c["full_name"].strip()]
    added, origin = [], {}
    for kind in ("copy", "relative", "namesake"):
        for card in rng.sample(whole, max(20, int(share * len(cards)))):
            # Someone with another first name
            other = next(o for o in iter(lambda: rng.choice(whole), None) if o["full_name"][:1].lower() != card["full_name"][:1].lower())
            key = 900_000_000 + len(added)
            added.append(altered(card, other, kind, rng) | {"contact_id": key})
            origin[key] = (kind, card["contact_id"])
    rows = [tuple(c.values()) for c in cards + added]
    rng.shuffle(rows)
    got = same_person(spark.createDataFrame(rows, tables.SCHEMAS[tables.CONTACTS])).collect()
    pairs = {(r.contact_id, r.other_contact_id) for r in got}
    assert len(pairs) == len(got) and all(a < b for a, b in pairs) and all(0.5 < r.probability <= 1 for r in got)
    found = {kind: [(card, key) in pairs for key, (k, card) in origin.items() if k == kind] for kind in ("copy", "relative", "namesake")}
    shares = {kind: sum(x) / len(x) for kind, x in found.items()}
    assert shares["copy"] >= 0.9 and shares["relative"] <= 0.05 and shares["namesake"] <= 0.01, shares


def test_spelling_order_and_separators_dont_matter(spark):
    born = dt.date(1970, 1, 2)
    rows = [(1, "Ada  Löw", "A@x.example", "0123 456-789", "1234 AB", born), (2, "LÖW, ADA", "a@x.example ", "0123456789", "1234ab", born),
            (3, "Ben Löw", "b@x.example", "0123456789", "1234 AB", dt.date(1999, 5, 6)), (4, None, None, None, None, None),
            (5, "Ada Löw", None, None, None, None)]
    got = same_person(spark.createDataFrame(rows, tables.SCHEMAS[tables.CONTACTS])).collect()
    assert [(r.contact_id, r.other_contact_id) for r in got] == [(1, 2)]
    assert same_person(spark.createDataFrame([], tables.SCHEMAS[tables.CONTACTS])).collect() == []
