"""How two tokenizers cut the same texts, aligned over a whole corpus.

Documents are shuffled by their full text, so that each distinct text is tokenised and
aligned once. Token pairs are then counted over the corpus, each text weighing as much
as it has copies, and the measures of a text are joined to the documents that hold it.

Both tokenizers cut a text's bytes into a row of tokens. Where tokens of both end at the
same byte, the text falls into groups; two tokens whose bytes overlap are linked.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import join_values, read_table, stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are tokenised and aligned together; one longer text goes alone.
BYTES_AT_ONCE = 1 << 20
#: A pair of ids (a, b) is stored as a * PAIR_BASE + b.
PAIR_BASE = 1 << 32

#: Counted id pairs up to which the counts are broadcast, about 150 MB; beyond, they are joined
#: by a shuffle. Both vocabularies are fixed, so the pairs level off as a corpus grows.
MOST_BROADCAST_PAIRS = 2_000_000

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
_ALIGNED = (
    "text_hash string, copies long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, pairs array<struct<pair: long, times: int>>"
)


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def _byte_level_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others,
    in order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """The bytes of each token id, and the id in decimal digits followed by a separator."""

    def __init__(self, tokens: list[bytes], between: bytes, after_group: bytes):
        self.tokens = np.array([*tokens, b""], object)[:-1]
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.written = np.array([[b"%d%s" % (k, end) for k in range(len(tokens))] for end in (between, after_group)], object)


class ByteTokenizer:
    """A byte-level BPE vocabulary from a file of the ``tokenizers`` library.

    Its ids are the ranks of its merges, which is how ``tiktoken`` holds a vocabulary; that
    library gives the same ids in a fifth of the time.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        ids = content["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        ranks = {bytes(alphabet[c] for c in name): k for name, k in ids.items() if name not in special}
        tokens = [b""] * (max(ids.values()) + 1)
        for token, k in ranks.items():
            tokens[k] = token
        self.vocabulary = Vocabulary(tokens, b",", b"|")
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(self._model.id_to_piece(k), self._model.is_byte(k)) for k in range(self._model.get_piece_size())]
        tokens = [bytes([int(p[3:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.vocabulary = Vocabulary(tokens, b",", b";")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@cache
def _tokenizers(folder: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Loaded once in each worker process."""
    return ByteTokenizer(os.path.join(folder, BYTE_VOCABULARY)), PieceTokenizer(os.path.join(folder, PIECE_MODEL))


class Row:
    """The tokens of several texts, one text after another."""

    def __init__(self, lists: list[list[int]], vocabulary: Vocabulary):
        self.ids = np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))
        self.ends = np.cumsum(vocabulary.lengths[self.ids])
        #: Where each text ends, in bytes from the start of the row.
        self.stops = np.concatenate(([0], self.ends))[np.cumsum([len(ids) for ids in lists])]

    def spells(self, vocabulary: Vocabulary, texts: list[bytes]) -> list[bool]:
        """Whether the tokens of each text spell it out exactly."""
        data = b"".join(vocabulary.tokens[self.ids].tolist())
        stops = self.stops.tolist()
        return [data[a:b] == text for a, b, text in zip([0, *stops[:-1]], stops, texts, strict=True)]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return values[first], np.diff(first, append=len(values))


def align(texts: list[str], a: ByteTokenizer, b: PieceTokenizer) -> list[tuple]:
    """For each text: n_a, n_b, n_groups, n_links, groups_sha256 and its linked id pairs with
    the number of times that each occurs.

    Empty texts, and texts that either tokenizer changes, have no tokens.
    """
    lists_a, lists_b = a.encode(texts), b.encode(texts)
    row_a, row_b = Row(lists_a, a.vocabulary), Row(lists_b, b.vocabulary)
    spaced = [b" " + text.encode() for text in texts]
    spelt = zip(texts, row_a.spells(a.vocabulary, spaced), row_b.spells(b.vocabulary, spaced), strict=True)
    good = [bool(text) and by_a and by_b for text, by_a, by_b in spelt]
    if not all(good):
        lists_a = [ids if ok else [] for ids, ok in zip(lists_a, good, strict=True)]
        lists_b = [ids if ok else [] for ids, ok in zip(lists_b, good, strict=True)]
        row_a, row_b = Row(lists_a, a.vocabulary), Row(lists_b, b.vocabulary)

    # As each text ends both an A and a B token, none mixes with the next. Bytes are
    # numbered from 1, so that a token's end is its last byte.
    ids_a, ids_b, ends_a, ends_b, stops = row_a.ids, row_b.ids, row_a.ends, row_b.ends, row_a.stops
    size = int(ends_a[-1]) if len(ends_a) else 0
    is_end_a, is_end_b = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
    is_end_a[ends_a], is_end_b[ends_b] = True, True
    closes_a, closes_b = is_end_b[ends_a], is_end_a[ends_b]

    # Between two neighbouring ends, of either kind, lies one A token over one B token.
    ends = np.flatnonzero(is_end_a | is_end_b)
    token_a, token_b = np.cumsum(is_end_a) - is_end_a, np.cumsum(is_end_b) - is_end_b
    pairs = ids_a[token_a[ends]] * PAIR_BASE + ids_b[token_b[ends]]

    # A group is written as its A ids, then its B ids.
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
    written = np.empty(len(ids_a) + len(ids_b), object)
    written[np.arange(len(ids_a)) + np.concatenate(([0], last_b + 1))[group_a]] = a.vocabulary.written[closes_a.astype(int), ids_a]
    written[np.arange(len(ids_b)) + last_a[group_b] + 1] = b.vocabulary.written[closes_b.astype(int), ids_b]
    written = written.tolist()

    rows = []
    token = link = group = 0
    n_links, n_groups = np.searchsorted(ends, stops, "right").tolist(), np.searchsorted(ends_a[last_a], stops, "right").tolist()
    for ids, others, to_link, to_group in zip(lists_a, lists_b, n_links, n_groups, strict=True):
        if not ids:
            rows.append((0, 0, 0, 0, "", pairs[:0], pairs[:0]))
            continue
        to_token = token + len(ids) + len(others)
        digest = hashlib.sha256(b"".join(written[token:to_token])[:-1]).hexdigest()
        rows.append((len(ids), len(others), to_group - group, to_link - link, digest, *_counted(pairs[link:to_link])))
        token, link, group = to_token, to_link, to_group
    return rows


def _in_portions(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BYTES_AT_ONCE:
            yield slice(start, k)
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def _aligned_batches(folder: str):
    """A function for ``mapInArrow`` over (text, text_hash, copies)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_type = pa.struct([("pair", pa.int64()), ("times", pa.int32())])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _in_portions(texts):
                *measures, pairs, times = zip(*align(texts[part], *_tokenizers(folder)), strict=True)
                offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                entries = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int32))], fields=list(pair_type)
                )
                rows = batch.slice(part.start, part.stop - part.start)
                columns = [rows.column("text_hash"), rows.column("copies"), *map(pa.array, measures)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(offsets, entries)],
                    names=["text_hash", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"],
                )

    return run


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, total, is_best): how many links of the corpus hold each linked pair of ids, and
    whether no other pair with the same B id has more."""
    linked = aligned.select("copies", F.explode("pairs").alias("p"))
    totals = linked.groupBy("p.pair").agg(F.sum(F.col("p.times") * F.col("copies")).alias("total"))
    totals = totals.withColumn("b", F.col("pair") % PAIR_BASE)
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    return totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("is_best"))


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id and the columns ``MEASURES``.

    n_a and n_b count the tokens; n_groups the groups; n_links the pairs of an A and a B
    token whose bytes overlap. The count of an id pair is the number of links in the
    corpus that hold it: count_sum adds it up over the document's links, and n_best
    counts the links whose pair has the highest count of its B id, ties included.
    groups_sha256 is the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, get zeros and ''. Repeated
    rows stay repeated and each weighs in the counts; other columns are ignored; an empty
    table gives an empty one. ``folder`` holds the two vocabularies, and is that of
    TOKENIZER_DIR by default.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.groupBy("text").agg(F.count("*").alias("copies")).withColumn("text_hash", F.sha2("text", 256))
    aligned = texts.select("text", "text_hash", "copies").mapInArrow(_aligned_batches(folder or tokenizer_folder()), _ALIGNED)
    aligned = stored(aligned.withColumn("text_no", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(pair_counts(aligned), "token-pairs")
    if counts.count() <= MOST_BROADCAST_PAIRS:
        counts = F.broadcast(counts)

    linked = aligned.select("text_no", F.explode("pairs").alias("p")).select("text_no", "p.pair", "p.times")
    sums = linked.join(counts, "pair").groupBy("text_no").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"),
    )
    measured = aligned.drop("pairs").join(sums, "text_no", "left").fillna(0, ["n_best", "count_sum"])
    measured = stored(measured.select("text_hash", "copies", *MEASURES), "text-measures")
    hashed = stored(docs.select("doc_id", F.sha2("text", 256).alias("text_hash")), "text-hashes")
    return join_values(hashed, measured, "text_hash", "copies").select("doc_id", *MEASURES)


def tokenizer_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two tokenizers aligned on all documents."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))
