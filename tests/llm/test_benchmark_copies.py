"""Benchmark items in documents: any place, any length, other values. All texts are made up."""

from __future__ import annotations

import pytest

from tests.llm.test_text_operators import prose
from tripflow.llm.decontamination import contaminated, without_benchmark

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"
ITEM = "on monday the baker sold 12 loaves to his neighbour Anna for 30 euros and kept the other 5"


def test_items_of_every_length_are_found_at_every_place(spark):
    words = "why does the moon pull the water of the sea".split()
    items = [(n, " ".join(words[:n])) for n in range(5, 10)]
    docs = [(100 * n + k, f"{prose(k, k)} {text} {prose(n, 20)}", "") for n, text in items for k in range(10)]
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).where("exact").collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(100 * n + k, n) for n, _ in items for k in range(10)}


@pytest.mark.parametrize("changed, exact", [
    (ITEM, True), (ITEM.replace("12", "15"), False), (ITEM.replace("Anna", "Bruno"), False),
    (ITEM.replace("12", "7").replace("Anna", "Bruno").replace("30", "21"), False),
])
def test_only_a_whole_copy_is_exact(spark, changed, exact):
    docs = spark.createDataFrame([(1, f"{prose(1, 13)} {changed} {prose(2, 9)}", "")], DOCS)
    found = contaminated(docs, spark.createDataFrame([(7, ITEM)], ITEMS)).collect()
    assert [(r.doc_id, r.item_id, r.exact) for r in found] == [(1, 7, exact)]


def test_each_text_is_judged_by_itself(spark):
    clean, dirty = prose(3, 40), f"{prose(4, 12)} {ITEM} {prose(5, 12)}"
    docs = [(1, clean, "a"), (1, dirty, "b"), (None, dirty, "c"), (None, clean, "d"), (2, None, "e"), (3, "", "f"), (4, clean, "g"), (4, clean, "g")]
    left = without_benchmark(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, ITEM), (None, clean), (8, None)], ITEMS))
    assert left.columns == ["doc_id", "text", "item_id"]
    assert sorted(r.item_id for r in left.collect()) == ["a", "d", "e", "f", "g", "g"]
