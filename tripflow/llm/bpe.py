"""Byte-level BPE by merge replay.

The distinct words of a slice of documents are laid end to end as one array of
symbols. An inverted index leads from each mergeable pair to the positions where it
stands; merges are then applied in rank order, each at all of its positions at once,
and only the pairs beside a merge are looked up again. Every document's ids are
gathered from its words' tokens, and decoding gathers the tokens' bytes back.

Ids equal those of the public ``tiktoken`` library without special tokens: each match
of the split pattern is encoded separately.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table

#: How the rank files' vocabularies split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters of text whose words are merged together; bounds a task's memory.
SLICE_CHARS = 8_000_000
_NONE = np.int32(2**31 - 1)


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class Vocabulary:
    """Token ranks, and the rank that each mergeable pair of tokens becomes."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ranks.values()) + 1
        self.byte_rank = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        by_rank = [b""] * self.size
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.token_bytes = np.frombuffer(b"".join(by_rank), np.uint8)
        self.token_lengths = np.array([len(t) for t in by_rank], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank each pair merges into, or ``_NONE``."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all words end to end, with each word's start and token count."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        size = int(ends[-1]) if len(words) else 0
        symbols = np.empty(size + 1, np.int32)
        symbols[:size] = self.byte_rank[np.frombuffer(b"".join(words), np.uint8)]
        symbols[size] = -1
        # Neighbours within a word; ``size`` stands for "none".
        after = np.arange(1, size + 2, dtype=np.int32)
        before = np.arange(-1, size, dtype=np.int32)
        after[ends - 1] = size
        before[ends - lengths] = size
        alive = np.ones(size, bool)
        pair = np.full(size + 1, _NONE, np.int32)

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def look_up(at: np.ndarray) -> None:
            """Renew the pairs that start at these positions and index them."""
            found = self.merged(symbols[at], symbols[after[at]])
            pair[at] = found
            known = found != _NONE
            at, found = at[known], found[known]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                rank = int(found[lo])
                if rank in index:
                    index[rank].append(at[lo:hi])
                else:
                    index[rank] = [at[lo:hi]]
                    heapq.heappush(waiting, rank)

        look_up(np.flatnonzero(after[:size] != size))
        while waiting:
            rank = heapq.heappop(waiting)
            parts = index.pop(rank)
            at = np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0]
            at = at[pair[at] == rank]
            if not len(at):
                continue
            touching = after[at[:-1]] == at[1:]
            if touching.any():  # as in "aaa": merge from the left, never one symbol twice
                run_start = np.flatnonzero(np.concatenate(([True], ~touching)))
                place = np.arange(len(at)) - np.repeat(run_start, np.diff([*run_start, len(at)]))
                at = at[place % 2 == 0]
            gone = after[at]
            beyond = after[gone]
            symbols[at] = rank
            after[at] = beyond
            before[beyond] = at
            alive[gone] = False
            pair[gone] = _NONE
            pair[at] = _NONE
            lefts = before[at]
            look_up(np.unique(np.concatenate((lefts[lefts != size], at[beyond != size]))))

        tokens = symbols[:size][alive]
        up_to = np.concatenate(([0], np.cumsum(alive)))
        starts = up_to[ends - lengths]
        return tokens, starts, up_to[ends] - starts

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.token_bytes, self.token_starts[ids], self.token_lengths[ids]).tobytes()


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, built once per process."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(rank_file)
    return _LOADED[key]


def slices(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Runs of whole texts of about ``chars`` characters."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(vocab: Vocabulary, texts: Iterable[str], slice_chars: int = SLICE_CHARS) -> Iterator[np.ndarray]:
    """The ids of each text, in order."""
    split = regex.compile(SPLIT_PATTERN).findall
    for held in slices(texts, slice_chars):
        codes: defaultdict[str, int] = defaultdict(count().__next__)
        spelled = [np.array(list(map(codes.__getitem__, split(text))), np.int32) for text in held]
        tokens, starts, lengths = vocab.encode_words([word.encode() for word in codes])
        for words in spelled:
            yield gathered(tokens, starts[words], lengths[words])


def read_rank_file(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """A rank file from ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """The text's token ids, as an array. A null text has none."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(shared.value)
        for texts in batches:
            yield pd.Series(list(encode_texts(vocab, texts.fillna(""))), dtype=object)

    return ids.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that an array of token ids stands for. Null ids have none."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(shared.value)
        for rows in batches:
            yield pd.Series([vocab.decode(np.asarray([] if x is None else x, np.int64)) for x in rows], dtype=object)

    return texts.asNondeterministic()(ids)


def round_trip(spark: SparkSession, text: Column, rank_file: bytes) -> Column:
    """Encodes and decodes each text: (n_tokens, ids_sha256, decoded_sha256).

    The digests are of the ids as little-endian unsigned 32-bit integers and of the
    decoded bytes, in lower-case hex. Ids stay inside the task, so a table of long
    texts returns three short values a row. A null text counts as empty.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(shared.value)
        for texts in batches:
            rows = [
                (
                    len(ids),
                    hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                    hashlib.sha256(vocab.decode(ids)).hexdigest(),
                )
                for ids in encode_texts(vocab, texts.fillna(""))
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests.asNondeterministic()(text)


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Rows with a null id or text are kept; a null text has no tokens. Repeated rows
    stay repeated, other columns are ignored, and an empty table gives an empty one.
    """
    coded = round_trip(docs.sparkSession, F.col("text"), rank_file)
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_rank_file())
