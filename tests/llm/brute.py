"""Plain Python versions of text operations, and made-up texts to compare them on."""

from __future__ import annotations

import random
import re


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_texts(seed: int, count: int = 60, vocabulary: int = 40) -> list[str | None]:
    """Invented texts with copies, edited copies, shared passages, runs, blanks, nulls and other scripts."""
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(vocabulary)] + ["Été", "ß", "數據", "a b", "x" * 300]
    passage = [rng.choice(vocab) for _ in range(70)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "One", "two words", "w1 " * 200]
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.3 and len(texts) > 10:
            base = list(words(rng.choice(texts)))
            for _ in range(rng.randint(0, 2)):
                if base:
                    base[rng.randrange(len(base))] = rng.choice(vocab)
        else:
            base = [rng.choice(vocab) for _ in range(rng.randint(1, 150))]
        if kind > 0.8:
            at, start = rng.randint(0, len(base)), rng.randint(0, 15)
            base[at:at] = passage[start:]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in base))
    return texts
