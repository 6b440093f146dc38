"""The filter audit against filters applied one after another. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from tripflow.llm import filter_audit
from tripflow.llm.filter_audit import COUNTS, audit_filters

DOCS = "doc_id long, text string, source string, row int"
LABELS = "doc_id long, quality int, toxic int"


def _failed(docs: list[tuple]) -> list[set[str]]:
    first: dict[str, int] = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    found = []
    for doc_id, text, *_ in docs:
        text = text or ""
        for blank in "\t\n\v\f\r":
            text = text.replace(blank, " ")
        words = [w for w in text.split(" ") if w]
        marks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and doc_id > first[docs[len(found)][1] or ""],
        }
        found.append({k for k, failed in marks.items() if failed})
    return found


def _expected(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    failed = _failed(docs)
    good = {k for k, quality, _ in labels if quality == 1 and k is not None}
    toxic = {k for k, _, bad in labels if bad == 1 and k is not None}
    rows: dict[tuple, list] = {}
    shapley: Counter = Counter()
    for part in {source or "" for _, _, source, _ in docs}:
        members = [(doc[0], marks) for doc, marks in zip(docs, failed, strict=True) if (doc[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                all_failed = sum(name in marks for _, marks in members)
                shapley[part, name] += len(removed)
                rows[part, order, step] = [
                    len(left), len(removed), all_failed - len(removed), sum(marks == {name} for _, marks in members),
                    sum(k in good for k, _ in removed), sum(k in toxic for k, _ in removed),
                ]
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in rows.items()}


def _corpus() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(3)
    texts = [None, "", "short text", "SHOUT " * 210, "a | b " * 150, "one two " * 200 + " x y"]
    texts += [" ".join(f"w{pick.randrange(400)}" for _ in range(pick.choice([150, 260]))) for _ in range(6)]
    texts.append(" ".join(f"word{k}" for k in range(205)) + " é" * 3)
    docs = [(k, pick.choice(texts), pick.choice(["s", "t", None, ""]), 0) for k in range(120)]
    docs += [(None, texts[2], "s", 0), (5, docs[5][1], "s", 0), (500, "x y", "only here", 0)]
    return docs, [(k, pick.choice([0, 1, None]), pick.choice([0, 1])) for k in range(0, 120, 2)] + [(4, 1, 1), (None, 1, 1), (999, 1, 1)]


@pytest.mark.parametrize("range_rows", [4, filter_audit.RANGE_ROWS])
def test_every_order_equals_filters_applied_one_by_one(spark, monkeypatch, range_rows):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", range_rows)
    docs, labels = _corpus()
    found = audit_filters(spark.createDataFrame(docs, DOCS).repartition(2), spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in found} == _expected(docs, labels)
    assert len(found) == 600 * 4


def test_an_empty_table_and_a_part_without_failures(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    fine = " ".join(f"word{k}" for k in range(300))
    rows = audit_filters(spark.createDataFrame([(1, fine, "s", 0)], DOCS), labels).collect()
    assert len(rows) == 600 and all(tuple(r[c] for c in COUNTS) == (1, 0, 0, 0, 0, 0, 0) for r in rows)
