"""Benchmark items found in texts, with and without edits."""

import random
import re

from farebox.llm.contamination import closest, contaminated, without_contaminated
from tests.llm.helpers import DOCS, frame, odd_texts, prose


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance_equals_the_table():
    pick = random.Random(4)
    for _ in range(200):
        item, text = ("".join(pick.choice("abc") for _ in range(n)).encode() for n in (pick.randint(1, 20), pick.randint(0, 40)))
        assert closest(item, text) == plain_distance(item, text)


def test_exact_and_edited_items_are_found(spark):
    items = {1: prose(901, 40), 2: prose(902, 35), 3: "short", 4: None}
    edited = items[2][:50] + "zz" + items[2][51:120] + items[2][123:]
    texts = odd_texts() | {300: prose(5, 50) + "\n" + items[1].upper().replace("É", "é").replace(" ", "\n ") + prose(6, 9), 301: edited, 302: items[1][:90] + prose(8, 50), 303: "short"}
    found = contaminated(frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(300, 1), (301, 2), (303, 3)}
    place = next(r for r in found if r["doc_id"] == 301)
    assert place["start"] == 0 and place["end"] == len(edited.encode())
    assert 0 < place["distance"] == plain_distance(items[2].encode(), edited.encode())[0]


def test_short_items_are_found_too(spark):
    """Every item against every text, by the distance table; one of 20 to 39 bytes may have one edit."""
    items = {1: "42 miles", 2: "what is the capital?!", 3: "x", 4: "", 5: "abcdefghijkl"}
    texts = {1: "It took 42 MILES to get", 2: "142 miles", 3: "42 miless", 4: "so, what is tha capital?! Paris", 5: "what is thaa capital?!", 6: "x", 7: "axe", 8: "(X)", 9: "zabcdefghijklz", 10: "é42 miles", 11: "42  miles"}
    texts |= {i: prose(i, 30) for i in range(20, 40)}
    found = contaminated(frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    expected = set()
    for i, text in texts.items():
        for j, item in items.items():
            low = " ".join(text.lower().split())
            whole = re.search(rf"(?<!\w){re.escape(item)}(?!\w)", low) if len(item) < 12 else plain_distance(item.encode(), low.encode())[0] <= len(item) // 20
            expected |= {(i, j)} if item and whole else set()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected >= {(1, 1), (4, 2), (6, 3), (8, 3), (9, 5), (11, 1)}


def test_rows_are_dropped_one_by_one(spark):
    """A bad text without an id goes; a good one with the id of a bad one stays."""
    item = prose(7, 40)
    rows = [(None, item), (1, item + " x"), (1, "clean"), (None, "clean too"), (2, None)]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], DOCS).withColumnRenamed("source", "item_id")
    left = without_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == docs.columns and sorted(str(r["text"]) for r in left.collect()) == ["None", "clean", "clean too"]


def test_empty_tables(spark):
    docs, items = frame(spark, {1: prose(1, 40)}), spark.createDataFrame([(1, prose(1, 40))], "item_id long, text string")
    assert contaminated(docs.where("false"), items).count() == 0
    assert contaminated(docs, items.where("false")).count() == 0
