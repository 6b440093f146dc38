"""Quality classifier trained without labels.

Overlapping heuristics each vote that a text is clean, that it is junk, or not at all.
Expectation-maximisation over all documents' votes estimates how far each heuristic
can be trusted, which gives every pattern of votes a probability of being clean. These
posterior labels train a linear scorer over hashed shape n-grams (letters and digits
reduced to their kind), and the scorer judges every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table, stored, unused_name

#: Texts of each side, and characters of a text, that the scorer is trained on at most.
TRAIN_PER_SIDE = 2000
TRAIN_MAX_CHARS = 20_000
#: Texts that score lower are rejected.
THRESHOLD = 0.2
BUCKETS = 4096
#: Runs without any sign that every text is taken to have, so that a few words say little.
_PRIOR_RUNS = 40
#: What the repetitiveness counts for, as a share of all runs.
_REPEATS_SHARE = 0.2

#: Each heuristic: a measured value, the bound up to which it votes "clean", and the
#: bound from which it votes "junk". Between them it abstains.
HEURISTICS = [
    ("symbols_per_word", 0.01, 0.15),
    ("exclamations_per_word", 0.02, 0.30),
    ("capital_share", 0.10, 0.40),
    ("bars_per_word", 0.001, 0.20),
    ("repeated_triples", 0.05, 0.30),
    ("other_than_prose", 0.25, 0.40),
    ("stuttered_words", 0.02, 0.10),
]
ABSTAIN, CLEAN, JUNK = 0, 1, 2

#: What a heuristic is expected to say of clean texts and of junk (abstain, clean, junk),
#: and how much that counts, as a share of all texts.
EXPECTED = ((0.29, 0.70, 0.01), (0.20, 0.50, 0.30))
EXPECTED_WEIGHT = 0.2

_CAPITALS = bytes(range(65, 91))
_PROSE_WORD = re.compile(rb"(?<!\S)[A-Z]?[a-z\x80-\xff]+[,.]?(?!\S)")


def repeated_triples(words: Sequence[bytes]) -> float:
    """Share of the three-word runs that repeat an earlier one."""
    runs = len(words) - 2
    return 1 - len(set(zip(words, words[1:], words[2:], strict=False))) / runs if runs > 0 else 0.0


def measures(text: str | None) -> tuple[float, ...] | None:
    """The values that the heuristics judge; None for a text without words."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return None
    return (
        (len(data) - len(data.translate(None, b"#*$%&<>"))) / n,
        data.count(b"!") / n,
        (len(data) - len(data.translate(None, _CAPITALS))) / sum(map(len, words)),
        data.count(b"|") / n,
        repeated_triples(words),
        1 - len(_PROSE_WORD.findall(data)) / n if n >= 20 else 0.3,
        sum(map(eq, words, words[1:])) / n,
    )


def votes(text: str | None) -> int:
    """The heuristics' votes as one number, two bits each. A text without words gets
    "junk" from every heuristic."""
    values = measures(text)
    if values is None:
        return sum(JUNK << 2 * k for k in range(len(HEURISTICS)))
    pattern = 0
    for k, (value, (_, clean, junk)) in enumerate(zip(values, HEURISTICS, strict=True)):
        pattern |= (JUNK if value >= junk else CLEAN if value <= clean else ABSTAIN) << 2 * k
    return pattern


def votes_column(text: Column) -> Column:
    @F.pandas_udf("int")
    def patterns(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(t) for t in texts], dtype="int32")

    return patterns.asNondeterministic()(text)


def estimate(patterns: Sequence[int], counts: Sequence[int], steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(probability of clean by pattern, how often each heuristic is right when it votes).

    At the start a text is taken for junk where any heuristic says so, as each looks for
    another kind of junk. That settles which of the two classes is "clean".
    """
    cast = np.array([[p >> 2 * k & 3 for k in range(len(HEURISTICS))] for p in patterns], int)
    cast = cast.reshape(-1, len(HEURISTICS))
    n = np.asarray(counts, float)
    posterior = np.where((cast == JUNK).any(1), 0.1, 0.9)
    told = np.zeros((len(HEURISTICS), 2, 3))
    for _ in range(steps):
        share = np.clip((posterior @ n + 1) / (n.sum() + 2), 0.01, 0.99)
        by_class = np.stack([posterior * n, (1 - posterior) * n])
        for k in range(len(HEURISTICS)):
            for vote in range(3):
                told[k, :, vote] = by_class[:, cast[:, k] == vote].sum(1)
        told += EXPECTED_WEIGHT * (n.sum() + 1) * np.array(EXPECTED)
        told /= told.sum(2, keepdims=True)
        log_odds = np.log(share / (1 - share)) + sum(
            np.log(told[k, 0, cast[:, k]] / told[k, 1, cast[:, k]]) for k in range(len(HEURISTICS))
        )
        renewed = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
        if np.abs(renewed - posterior).max(initial=0) < 1e-7:
            break
        posterior = renewed
    right = share * told[:, 0, CLEAN] + (1 - share) * told[:, 1, JUNK]
    return posterior, right / (right + share * told[:, 0, JUNK] + (1 - share) * told[:, 1, CLEAN])


def _shapes() -> bytes:
    """Every byte's kind: lower case, capital, digit, non-ASCII, white space, or itself."""
    kinds = bytearray(range(256))
    for low, high, kind in ((97, 123, b"a"), (65, 91, b"A"), (48, 58, b"9"), (128, 256, b"a"), (9, 14, b" ")):
        kinds[low:high] = kind * (high - low)
    return bytes(kinds)


_SHAPES = _shapes()


def hashed_shapes(data: bytes) -> np.ndarray:
    """The bucket of each run of four shapes in a text's bytes."""
    data = np.frombuffer(b" " + data.translate(_SHAPES) + b"   ", np.uint8).astype(np.uint32)
    runs = ((data[:-3] * 31 + data[1:-2]) * 31 + data[2:-1]) * 31 + data[3:]
    return (runs * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _features(text: str | None) -> tuple[np.ndarray, int]:
    """The buckets of a text's shapes, and that of its repetitiveness in tenths."""
    data = (text or "").encode()
    return hashed_shapes(data), BUCKETS + int(10 * repeated_triples(data.split()))


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is clean."""
        if not text or text.isspace():
            return 0.0
        shapes, repeats = _features(text)
        x = float(self.weights[shapes].sum()) / (len(shapes) + _PRIOR_RUNS) + self.intercept
        x += _REPEATS_SHARE * float(self.weights[repeats])
        return 1 / (1 + np.exp(-min(30.0, max(-30.0, x))))


def train_scorer(texts: Sequence[str], clean: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> Scorer:
    """A logistic scorer of bucket shares, fitted to probabilities of being clean. Both
    sides weigh the same. Without texts of both sides every text scores as clean."""
    if not len(texts) or clean.min() > 0.5 or clean.max() < 0.5:
        return Scorer(np.zeros(BUCKETS + 11), 5.0)
    shares = np.zeros((len(texts), BUCKETS + 11), np.float32)
    for row, text in zip(shares, texts, strict=True):
        shapes, repeats = _features(text)
        row[:] = np.bincount(shapes, minlength=len(row)) / (len(shapes) + _PRIOR_RUNS)
        row[repeats] = _REPEATS_SHARE
    scale = np.sqrt((shares**2).mean(0)) + 1e-3
    shares /= scale
    side = clean >= 0.5
    weigh = np.where(side, 0.5 / side.sum(), 0.5 / (~side).sum())
    w, b = np.zeros(shares.shape[1], np.float32), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):  # Adam
        p = 1 / (1 + np.exp(-np.clip(shares @ w + b, -30, 30)))
        slope = weigh * (p - clean)
        gradient = np.append(slope.astype(np.float32) @ shares + ridge * w, slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        change = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w -= change[:-1].astype(np.float32)
        b -= change[-1]
    return Scorer((w / scale).astype(np.float64), float(b))


def train(docs: DataFrame, per_side: int = TRAIN_PER_SIDE) -> Scorer:
    """Estimates the heuristics over all documents and trains the scorer on a bounded,
    repeatable sample of texts with their posterior labels."""
    cast = stored(docs.select("doc_id", votes_column(F.col("text")).alias("votes")), "quality-votes")
    patterns = cast.groupBy("votes").count().collect()  # at most 3 votes to the power of the heuristics
    patterns.sort(key=lambda r: r["votes"])
    posterior, _ = estimate([r["votes"] for r in patterns], [r["count"] for r in patterns])
    clean_of = {r["votes"]: float(p) for r, p in zip(patterns, posterior, strict=True)}
    sides = [[v for v, p in clean_of.items() if (p >= 0.5) == clean] for clean in (True, False)]
    chosen = [
        cast.where(F.col("votes").isin(side)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_side) for side in sides
    ]
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= TRAIN_MAX_CHARS)
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("doc_id", "text", "votes").collect()
    )
    rows.sort(key=lambda r: (str(r.doc_id), r.text))
    return train_scorer([r.text for r in rows], np.array([clean_of[r.votes] for r in rows]))


def score_column(spark: SparkSession, text: Column, scorer: Scorer) -> Column:
    """Probability that the text is clean; 0 for a null text or one without words."""
    shared = spark.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return scores.asNondeterministic()(text)


def classify(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (probability of being clean) and kept.

    Texts without words are never kept. Repeated rows stay repeated, other columns are
    ignored, rows with a null id are scored, and an empty table gives an empty one.
    """
    scored = docs.select("doc_id", score_column(docs.sparkSession, F.col("text"), train(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= THRESHOLD)


def keep_clean(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that the classifier rejects; all columns stay."""
    name = unused_name(docs, "clean_score")
    scored = docs.withColumn(name, score_column(docs.sparkSession, F.col("text"), train(docs)))
    return scored.where(F.col(name) >= THRESHOLD).drop(name)


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of all documents."""
    return classify(read_table(spark, tables_dir, "documents"))
