"""Licence scan by an exact set-similarity join.

Every text is cut into blocks of words, and every block is joined with the licence
templates of which it contains a large enough share. The join is exact and skips most
work by three filters. Words are ordered by their frequency in the whole corpus; a
block can only match a template if it has one of the template's few rarest words (the
prefix). It must also have enough words at all (length), and enough of the template's
words must be left after the one that was found (position). The words must then stand
close together, so that common words strewn over a block don't make a notice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table

#: Licence notices by label.
TEMPLATES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Released under the MIT License"],
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "all-rights-reserved": ["All rights reserved"],
}
#: Phrases that name a licence by themselves, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Words that tell similar licences apart: a template that has one is only found with it.
#: ``marked`` makes those with a hyphen.
NAMES = frozenset([b"mit-", b"apache", b"by-", b"by-nc", b"by-sa", b"by-nd"])
#: Share of a template's words that a block must contain.
CONTAINMENT = 0.8
#: Texts are cut into blocks of at least this many words, across line breaks; each starts half
#: a block after the last. Long templates make longer blocks.
BLOCK_WORDS = 64

#: Bytes that make up words, A-Z as a-z; all others separate them.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def reach_of(words: int) -> int:
    """Within how many words a template of ``words`` words must stand: half as many again, and one."""
    return words * 3 // 2 + 1


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def marked(words: list[bytes]) -> list[bytes]:
    """The words, with those marked that name a licence: "mit-" before "license" (German texts
    have "mit" too), and the variants after "CC BY", or "by-" where none follows."""
    if b"cc" not in words and b"mit" not in words:
        return words
    out = list(words)
    for k in range(1, len(words)):
        if words[k - 1] == b"mit" and words[k] in (b"license", b"licence"):
            out[k - 1] = b"mit-"
        elif words[k - 1 : k + 1] == [b"cc", b"by"]:
            end = k + 1
            while end < len(words) and words[end] in (b"nc", b"sa", b"nd"):
                out[end] = b"by-" + words[end]
                end += 1
            if end == k + 1:
                out[k] = b"by-"
    return out


def _numbered(words: list[bytes]) -> list[tuple[bytes, int]]:
    """Words as a set that keeps repeats: each with the number of its occurrence."""
    seen: Counter[bytes] = Counter()
    out = []
    for word in words:
        out.append((word, seen[word]))
        seen[word] += 1
    return out


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[tuple[bytes, int], ...]  # rarest in the corpus first
    needed: int
    names: frozenset[tuple[bytes, int]]

    def common(self, block: set[tuple[bytes, int]]) -> int:
        """How many of the template's words the block has; 0 if too few. Rare words come
        first, and the count ends once the places left can't make up for those missed."""
        if not self.names <= block:
            return 0
        found = 0
        for left, word in zip(range(len(self.words), 0, -1), self.words, strict=True):
            if found + left < self.needed:
                return 0
            found += word in block
        return found if found >= self.needed else 0

    def closest(self, block: list[bytes]) -> int:
        """The most of the template's words that stand within its reach; 0 if too few."""
        wanted = Counter(word for word, _ in self.words)
        reach = reach_of(len(self.words))
        held: Counter[bytes] = Counter()
        common = most = 0
        for at, word in enumerate(block):
            if at >= reach and (gone := block[at - reach]) in wanted:
                common -= held[gone] <= wanted[gone]
                held[gone] -= 1
            if word in wanted:
                held[word] += 1
                common += held[word] <= wanted[word]
            most = max(most, common)
        return most if most >= self.needed else 0


class TemplateIndex:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: Mapping[str, list[str]], frequency: Mapping[bytes, int],
                 containment: float = CONTAINMENT) -> None:
        self.by_prefix: dict[bytes, list[Template]] = {}
        self.block_words = BLOCK_WORDS
        for label, texts in templates.items():
            for text in texts:
                found = _numbered(marked(words_of(text)))
                if not found:
                    raise ValueError(f"a template needs a word: {text!r}")
                self.block_words = max(self.block_words, 2 * reach_of(len(found)))
                found.sort(key=lambda w: (frequency.get(w[0], 0), w))
                needed = math.ceil(containment * len(found) - 1e-9)
                template = Template(label, tuple(found), needed, frozenset(w for w in found if w[0] in NAMES))
                for word in {word for word, _ in found[: len(found) - needed + 1]}:
                    self.by_prefix.setdefault(word, []).append(template)
        self.prefix_words = frozenset(self.by_prefix)

    def matches(self, block: list[bytes]) -> dict[str, float]:
        """The labels of all templates that the block contains, with the share contained."""
        held = set(_numbered(block))
        shares: dict[str, float] = {}
        tried = set()
        for word in self.prefix_words.intersection(block):
            for template in self.by_prefix[word]:
                if template in tried or len(block) < template.needed:
                    continue
                tried.add(template)
                if template.common(held) and (common := template.closest(block)):
                    shares[template.label] = max(shares.get(template.label, 0), common / len(template.words))
        return shares


def blocks_of(words: list[bytes], size: int) -> Iterator[list[bytes]]:
    for k in range(0, max(1, len(words) - size // 2), size // 2):
        yield words[k : k + size]


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(first word's number, label) of every place where a phrase stands."""
    found = []
    for phrase, label in phrases.items():
        parts = words_of(phrase)
        at = -1
        for _ in range(words.count(parts[-1])):
            at = words.index(parts[-1], at + 1)
            start = at - len(parts) + 1
            if start >= 0 and words[start : at + 1] == parts:
                found.append((start, label))
    return sorted(found)


def scan_text(text: str | None, index: TemplateIndex, phrases: Mapping[str, str] = PHRASES) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of a text."""
    words = words_of(text)
    places = phrase_places(words, phrases)
    base = {label for _, label in places}
    found: dict[str, float] = {}
    notice_words = marked(words)
    if not index.prefix_words.isdisjoint(notice_words):
        for block in blocks_of(notice_words, index.block_words):
            for label, share in index.matches(block).items():
                found[label] = max(found.get(label, 0.0), share)
    first, last = (places[0][0], places[-1][0]) if places else (None, None)
    score = 1.0 if base else max(found.values(), default=0.0)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | found.keys())), score


def word_frequencies(docs: DataFrame, templates: Mapping[str, list[str]]) -> dict[bytes, int]:
    """In how many documents of the whole table each word of the templates stands."""
    wanted = frozenset(w for texts in templates.values() for text in texts for w in marked(words_of(text)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(wanted.intersection(marked(words_of(text))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "docs"]
        )

    counts = docs.select("text").mapInArrow(count, "word binary, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {bytes(r.word): r.docs for r in counts.collect()}


SCAN = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_column(text: Column, index: TemplateIndex) -> Column:
    """``scan_text`` as a struct of the columns in ``SCAN``."""
    names = [field.split()[0] for field in SCAN.split(", ")]

    @F.pandas_udf(SCAN)
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan_text(t, index) for t in texts], columns=names)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan.asNondeterministic()(text)


def scan_licences(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """One row per document: doc_id and the columns in ``SCAN``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from phrases that
    name a licence; ``labels`` adds those of the templates found. ``score`` is 1 for a
    phrase, else the largest share of a template found, else 0. Null texts have no
    words. Repeated rows stay repeated, and other columns are ignored.
    """
    index = TemplateIndex(templates, word_frequencies(docs, templates))
    return docs.select("doc_id", scan_column(F.col("text"), index).alias("s")).select("doc_id", "s.*")


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in all documents."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
