"""Toxicity by compression distance.

Two zstandard dictionaries are trained on whole texts, each language with an equal share.
Both hold what texts of either kind have in common; the passages that are much denser in
toxic texts stand only in the toxic one. Every word is compressed with both, and a word
that the toxic dictionary shortens more is evidence. How dense such words must be is
calibrated on labelled texts that the dictionaries have not seen, so mild words count by
how often they occur.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import held_out, labelled_sample, read_table

#: Rows of each class, and characters of a text, that are learned from at most.
LEARN_PER_CLASS = 1500
LEARN_MAX_CHARS = 10_000
MAX_WINDOW_BYTES = 160
THRESHOLD = 0.7
#: Lengths of the passages in bytes; the shorter is the least that zstandard matches.
_PASSAGES = (5, 8)
#: Occurrences of a passage in one text that count at most.
_REPEATS = 5
#: Bytes of each language's common dictionary.
_COMMON_BYTES = 4000
_LEAD = b" \1\2\3\4\5\6\7\x0e\x0f\x10\x11\x12\x13\x14\x15\x16\x17\x18"
#: Bytes saved that make a word evidence of each level, and the number of words of which
#: one such word is full evidence.
LEVELS = (1, 2, 3, 4)
DENSE = 40
#: Words whose evidence is remembered.
_REMEMBERED = 1 << 18


def _plain(text: str | None) -> bytes:
    return b" " + b" ".join((text or "").lower().encode().split()) + b" "


def _passages(text: bytes) -> Counter[bytes]:
    """Words with the spaces around them, passages of these, and how often each occurs."""
    found: Counter[bytes] = Counter()
    for word, times in Counter(text.split()).items():
        word = b" %b " % word
        if min(_PASSAGES) <= len(word) <= MAX_WINDOW_BYTES and len(word) not in _PASSAGES:
            found[word] += times
        for size in _PASSAGES:
            for k in range(len(word) - size + 1):
                found[word[k : k + size]] += times
    return found


def toxic_passages(toxic: list[bytes], ordinary: list[bytes], least_texts: int = 3, contrast: float = 20,
                   least_gain: float = 0.01) -> list[bytes]:
    """Short passages that cover the toxic texts and are much denser there than in ordinary ones.

    Greedy covering: each step takes the passage that says most of the toxic texts, where
    a text counts half as much for each passage it already has. What merely comes along
    with toxic passages in the same texts is therefore passed over.
    """
    where: defaultdict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for number, text in enumerate(toxic):
        for passage, times in _passages(text).items():
            where[passage].append((number, min(times, _REPEATS)))
    where = {p: texts for p, texts in where.items() if len(texts) >= least_texts}
    elsewhere: Counter[bytes] = Counter()
    for text in ordinary:
        found = _passages(text)
        for passage in where.keys() & found.keys():
            elsewhere[passage] += min(found[passage], _REPEATS)
    open_ = {
        p: np.array(texts).T
        for p, texts in sorted(where.items())
        if sum(times for _, times in texts) / len(toxic) > contrast * (elsewhere[p] + 1) / (len(ordinary) + 1)
    }
    weight = np.ones(len(toxic))
    chosen: list[bytes] = []
    while open_:
        gains = {p: (weight[texts] * (1 - 0.5**times)).sum() * len(p) ** 0.5 for p, (texts, times) in open_.items()}
        best = max(gains, key=gains.__getitem__)
        if gains[best] < least_gain * len(toxic):
            break
        chosen.append(best)
        weight[open_.pop(best)[0]] /= 2
    return chosen


def common_text(texts: list[bytes], size: int = _COMMON_BYTES) -> bytes:
    """What whole texts have in common, as a trained dictionary of ``size`` bytes; their
    beginnings where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, texts, k=16, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(text[: size // max(1, len(texts))] for text in texts)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibrated weights; small and plain, so it can be
    broadcast and stored."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return _compressor(self.toxic), _compressor(self.ordinary)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    size = max(12, len(content).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        window_log=size, chain_log=size, hash_log=size, search_log=5, min_match=min(_PASSAGES), target_length=64,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _windows(text: bytes) -> Iterator[bytes]:
    """The words of a text; very long ones are cut into overlapping windows."""
    for word in text.split():
        if len(word) <= MAX_WINDOW_BYTES:
            yield word
        else:
            for j in range(0, len(word), MAX_WINDOW_BYTES - max(_PASSAGES)):
                yield word[j : j + MAX_WINDOW_BYTES]


def _evidence(texts: Iterable[str | None], model: ToxicityModel) -> np.ndarray:
    """For each text, how dense the words are that the toxic dictionary shortens by 1, 2, 3
    and 4 bytes more than the ordinary one; zeros for an empty text."""
    toxic, ordinary = (c.compress for c in model.compressors())

    @lru_cache(_REMEMBERED)
    def saved(word: bytes) -> int:
        # Both dictionaries end in the lead, so zstandard always compresses and lengths can be
        # compared to the byte. It doesn't search the last bytes of its input: hence the second one.
        framed = b"%b %b %b" % (_LEAD, word, _LEAD)
        return len(ordinary(framed)) - len(toxic(framed))

    rows = []
    for text in texts:
        found = Counter(map(saved, _windows(_plain(text))))
        words = max(1, found.total())
        rows.append([min(1.0, DENSE * sum(n for s, n in found.items() if s >= least) / words) for least in LEVELS])
    return np.array(rows, float).reshape(-1, len(LEVELS))


def _fit(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept comes last."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + penalty @ w
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(rows: list[tuple[str, int, str | None]]) -> ToxicityModel:
    """A model from (text, 0 or 1, language) rows: every other row of each class and
    language trains the dictionaries, the rest calibrate. Without rows of both classes
    every text gets the share of toxic rows."""
    rows = sorted(rows, key=lambda row: (row[2] or "", row[1]))
    first, second = rows[::2], rows[1::2]
    passages: list[bytes] = []
    common = b""
    for language in sorted({row[2] or "" for row in first}):
        toxic, ordinary = ([_plain(t) for t, y, lang in first if y == kind and (lang or "") == language] for kind in (1, 0))
        if toxic and ordinary:
            passages += toxic_passages(toxic, ordinary)
        common += common_text(ordinary + toxic)
    for passage in passages:
        common = common.replace(passage.strip(), b"\0")
    # The zero bytes keep the end of one passage and the start of the next from matching.
    found = b"".join(passage + b"\0" for passage in reversed(passages))
    model = ToxicityModel(found + common + _LEAD, bytes(len(found)) + common + _LEAD, ())
    if not passages or len({y for _, y, _ in second}) < 2:
        share = (sum(y for _, y, _ in rows) + 0.5) / (len(rows) + 1)
        weights = np.array([0.0] * len(LEVELS) + [math.log(share / (1 - share))])
    else:
        weights = _fit(_evidence([t for t, _, _ in second], model), np.array([y for _, y, _ in second], float))
    return ToxicityModel(model.toxic, model.ordinary, tuple(map(float, weights)))


def score_texts(model: ToxicityModel, texts: pd.Series) -> np.ndarray:
    w = np.array(model.weights)
    return 1 / (1 + np.exp(-np.clip(_evidence(texts, model) @ w[:-1] + w[-1], -30, 30)))


def score_column(text: Column, model: ToxicityModel) -> Column:
    """How likely the text is toxic, from 0 to 1. Null and empty texts get the score of a
    text without any evidence."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, texts))

    return scores.asNondeterministic()(text)


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = LEARN_PER_CLASS) -> ToxicityModel:
    """A model from a bounded sample of labelled documents, the held-out third left out.
    Without a column ``lang`` all texts count as one language."""
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    return train(labelled_sample(docs, labels, "toxic", per_class, LEARN_MAX_CHARS, "lang"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted (1 from 0.7).

    Learns from the labels, but for those of the held-out third of the documents.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = train_on(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
