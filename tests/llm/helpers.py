"""Small document tables that tests build, with odd rows: nulls, blanks, ties, repeats and a long text."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sé", "to") for b in ("", "ra", "sti", "ndo", "win", "ß")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) for _ in range(words))


def frame(spark, texts: dict[int, str | None]):
    """A documents table; every third row has a null language and source."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 3 == 0 else f"src{i % 5}", None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def odd_texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, nulls, blanks, short ones and one very long one."""
    base = prose(1, 120)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "One", 6: base, 7: base, 8: base.upper(), 9: base.replace("ke ", "xx ", 1)}
    texts |= {10: prose(2, 40) + "\n" + base, 11: base[:200], 12: "a" * 3000, 13: "é" * 90, 14: "é" * 90 + "a", 15: prose(3, 20_000), 16: "\x00\x1f tail"}
    return texts | {i: prose(i, i) for i in range(20, 60)}
