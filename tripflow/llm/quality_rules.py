"""Quality rules learned as a decision list.

Sequential covering (in the manner of RIPPER): a rule is a conjunction of threshold
conditions on text statistics. It is grown condition by condition on two thirds of the
uncovered rows for the largest information gain, pruned on the last third, and kept
while it is precise enough; the rows that it covers are then set aside. The ordered
rules become one Spark conditional expression over the statistics' columns, so
applying them is a plain projection.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import labelled_sample, read_table

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WHITE = " \t\n\v\f\r"
#: Rows of each class, and characters of a text, that the rules are learned from at most.
LEARN_PER_CLASS = 3000
LEARN_MAX_CHARS = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the rules may test: shares, so that one threshold suits texts of any length.
SHARES = ["symbols_per_word", "dup_lines_per_line", "repeated_share", "word_length", "capital_share", "marks_per_word"]


def repeated_words(words: Sequence[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside a window of ``window`` words that stands at least twice in the text."""
    if len(words) < window + 1:
        return 0
    codes: dict[bytes, int] = {}
    grams = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    first = grams
    # Equal windows have equal hashes, so without equal hashes there is nothing to find.
    hashed = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + first[k : len(words) - window + 1 + k].view(np.uint64)
    hashed.sort()
    if not (hashed[1:] == hashed[:-1]).any():
        return 0
    for k in range(1, window):  # number the windows one word longer each time
        joined = grams[:-1] * len(codes) + first[k:]
        if k < window - 1:
            grams = np.unique(joined, return_inverse=True)[1]
        else:
            _, grams, seen = np.unique(joined, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(seen[grams] > 1)
    if not len(repeated):
        return 0
    return int(np.minimum(np.diff(repeated, append=repeated[-1] + window), window).sum())


def text_statistics(text: str | None) -> tuple:
    """The values of ``COUNTS`` and ``SHARES``. Null and empty texts give zeros."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    if not n:
        return (0, 0, symbols, 0, 0) + (0.0,) * len(SHARES)
    chars = len(text) - (len(data) - sum(map(len, words)))
    lines = Counter(line for line in text.split("\n") if line.strip(_WHITE))
    n_lines = lines.total()
    repeated = repeated_words(words)
    shares = (
        symbols / n,
        (n_lines - len(lines)) / n_lines,
        repeated / n,
        chars / n,
        (len(data) - len(data.translate(None, _CAPITALS))) / chars,
        (text.count("!") + text.count("?")) / n,
    )
    return (n, chars, symbols, n_lines - len(lines), repeated) + shares


def statistics_column(text: Column) -> Column:
    """``text_statistics`` as a struct of the columns ``COUNTS`` and ``SHARES``."""
    fields = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])

    @F.pandas_udf(fields)
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_statistics(t) for t in texts], columns=COUNTS + SHARES)

    return statistics.asNondeterministic()(text)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.statistic]
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        held &= condition.holds(table)
    return held


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, held: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the largest gain (FOIL's measure) over the rows still held."""
    p, n = int(bad[held].sum()), int(held.sum())
    before = math.log2(p / n)
    best: tuple[float, Condition | None] = (0.0, None)
    for name, column in table.items():
        order = np.argsort(column[held], kind="stable")
        values, hits = column[held][order], np.cumsum(bad[held][order])
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        if not len(cuts):
            continue
        below, rows_below = hits[cuts - 1], cuts
        for above, pos, rows in ((True, p - below, n - rows_below), (False, below, rows_below)):
            gain = np.where(pos > 0, pos * (np.log2(np.maximum(pos, 1) / rows) - before), 0)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-9:
                middle = float((values[cuts[k] - 1] + values[cuts[k]]) / 2)
                best = (float(gain[k]), Condition(name, above, middle))
    return best


def learn_rules(statistics: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4,
                least_precision: float = 0.9, least_rows: int = 5) -> list[Rule]:
    """An ordered list of rules, each of which marks rows as bad.

    ``bad`` is boolean. A rule must cover ``least_rows`` rows and be right for
    ``least_precision`` of them. No bad rows, or none that statistics tell apart, give
    an empty list. The result depends only on the rows and their order.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    prune = np.arange(len(bad)) % 3 == 2
    while len(rules) < max_rules and bad[left & ~prune].any():
        grow = left & ~prune
        rule: Rule = ()
        held = grow.copy()
        while len(rule) < max_conditions and bad[held].any() and not bad[held].all():
            _, condition = _best_condition(statistics, bad, held)
            if condition is None:
                break
            rule += (condition,)
            held &= condition.holds(statistics)
        if not rule:
            break

        def worth(candidate: Rule) -> float:
            hit = _covered(candidate, statistics) & left & prune
            right, wrong = int(bad[hit].sum()), int((~bad[hit]).sum())
            return (right - wrong) / max(1, right + wrong) * (right + wrong) / (right + wrong + 1)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        hit = _covered(rule, statistics) & left
        if hit.sum() < least_rows or bad[hit].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rule_number(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a row meets; 0 if it meets none."""
    chain = None
    for number, rule in enumerate(rules, 1):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        chain = F.when(met, number) if chain is None else chain.when(met, number)
    return F.lit(0) if chain is None else chain.otherwise(0)


def learn_from(docs: DataFrame, labels: DataFrame, per_class: int = LEARN_PER_CLASS) -> list[Rule]:
    """Rules learned from a bounded sample of labelled documents (quality 0 is bad)."""
    rows = labelled_sample(docs, labels, "quality", per_class, LEARN_MAX_CHARS)
    if not rows:
        return []
    table = np.array([text_statistics(text)[len(COUNTS) :] for text, _ in rows], np.float64)
    return learn_rules(dict(zip(SHARES, table.T, strict=True)), np.array([y == 0 for _, y in rows]))


def apply_rules(docs: DataFrame, rules: list[Rule], least_words: int = 10, max_repeated: float = 0.2) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept, and rule.

    ``base_failed`` marks texts of under ``least_words`` words, or with over
    ``max_repeated`` of their words in repeated windows. ``kept`` is false for those
    and for texts that meet a rule, whose number is in ``rule`` (0: none). A null text
    has no words and fails. Repeated rows stay repeated; other columns are ignored.
    """
    measured = docs.select("doc_id", statistics_column(F.col("text")).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * (max_repeated * 100))
    return measured.withColumn("rule", rule_number(rules)).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("rule") == 0)).alias("kept"), "rule"
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of all documents, by rules learned from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    return apply_rules(docs, learn_from(docs, read_table(spark, tables_dir, "labels")))
