"""Text operators against brute force, exact round trips and held-out rows.

All texts, toxic and personal ones included, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import pairwise

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from tripflow.llm import (
    bpe,
    components,
    decontamination,
    hilbert_shards,
    licences,
    pseudonyms,
    quality_rules,
    simhash,
    toxicity,
    warc,
    weak_labels,
)

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [
    (1, None, None, None, "x"), (2, "", "en", None, None), (3, " \n\t ", "en", "s", "x"), (None, "no id here", "en", "s", "x"),
    (4, "word " * 30_000, "en", "s", "x"), (5, "same text", "en", "s", "x"), (5, "same text", "en", "s", "x"),
    (6, "a" * 50_000, "de", "s", "x"), (7, "naïve 数学 🙂 ok", "zh", "s", "x"),
]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["th", "er", "on", "an", "re", "he"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_odd_rows_and_empty_tables(spark, odd, labels):
    benchmark = spark.createDataFrame([(1, None), (None, "a b c d e f"), (2, "short")], "item_id long, text string")
    rank_file = bpe.read_rank_file()
    per_row = {
        "toxicity": lambda d: d.select("doc_id", toxicity.score_column(F.col("text"), toxicity.train_on(d, labels))),
        "rules": lambda d: quality_rules.apply_rules(d, quality_rules.learn_from(d, labels)),
        "simhash": simhash.near_duplicates,
        "tokens": lambda d: bpe.token_digests(d, rank_file),
        "pseudonyms": lambda d: pseudonyms.pseudonymised_documents(d, "key"),
        "licences": licences.scan_licences,
        "classifier": weak_labels.classify,
        "shards": hilbert_shards.shard_documents,
    }
    for name, operator in per_row.items():
        found = Counter(r.doc_id for r in operator(odd).collect())
        assert found == Counter(r[0] for r in ODD), name
        assert operator(odd.limit(0)).count() == 0, name
    assert decontamination.contaminated(odd, benchmark).count() == 0


def test_tokens_equal_the_library_and_decode_back(spark):
    rank_file = bpe.read_rank_file()
    ranks = {bpe.base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [prose(k, 50) for k in range(20)] + ["aaaaaaa", "abababab  \n x", "it's <|endoftext|> 12345", "é数学🙂", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r.doc_id: r.ids for r in docs.select("doc_id", bpe.encode(spark, F.col("text"), rank_file).alias("ids")).collect()}
    assert [ids[k] for k in range(len(texts))] == [library.encode_ordinary(t) for t in texts]
    for r in bpe.token_digests(docs, rank_file).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(7)
    values = [pick.getrandbits(64) for _ in range(40)]
    for value in values[:20]:  # chains of close fingerprints, across all blocks
        for _ in range(15):
            value ^= sum(1 << b for b in pick.sample(range(64), 3))
            values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")
    for largest in (4096, 3):  # the second deals every group into parts
        links = simhash.near_links(frame.distinct(), max_compared=largest)
        root = {r.node: r.root for r in components.components(links).collect()}
        for a, x in zip(values, signed, strict=True):
            for b, y in zip(values, signed, strict=True):
                if a != b and (a ^ b).bit_count() <= 3:
                    assert root[x] == root[y]
        assert len(set(root.values())) == 20


def test_one_document_of_each_group_stays(spark):
    one, other, third = prose(1, 40), prose(2, 40), prose(3, 40)
    rows = [(1, one, "a"), (2, one, "b"), (3, other, "c"), (2, other, "d"), (2, third, "e"), (None, one, "f"), (None, "", "g"), (None, None, "h")]
    kept = simhash.first_of_each(spark.createDataFrame(rows, "doc_id long, text string, text_hash string"))
    assert kept.columns == ["doc_id", "text", "text_hash"]
    # Id 2 stands for three texts: a copy of 1's, the first of a pair, and one of its own.
    names = {r.text_hash for r in kept.collect()}
    assert {"a", "d", "e"} < names and len(names) == 4 and names & {"g", "h"}


def test_fingerprint_bits_are_majorities():
    words = "One two THREE four five".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint("One two\nTHREE  four five") == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_repeated_words_equal_brute_force():
    pick = random.Random(3)
    for _ in range(300):
        words = [pick.choice([b"a", b"b"]) for _ in range(pick.randrange(25))]
        grams = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {j for k in range(len(words) - 4) if grams[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_rules_and_classifier_tell_junk_from_prose(spark):
    texts = [(k, prose(k, 60), 1) if k % 4 else (k, " ".join(w + "$$$" for w in prose(k, 60).split()), 0) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    for verdicts in (quality_rules.apply_rules(docs, quality_rules.learn_from(docs, docs)), weak_labels.classify(docs)):
        kept = {r.doc_id: r.kept for r in verdicts.collect()}
        assert sum(kept[k] == bool(q) for k, _, q in texts) >= 395


def test_toxicity_on_held_out_texts(spark):
    insults = ["numbskull", "dimwit", "blockhead", "nitwit"]
    rows = []
    for k in range(600):
        words = prose(k, 80).split()
        if k % 3 == 0:
            for at in (10, 30, 50, 70):
                words[at] = insults[(k + at) % 4]
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on(docs, docs)
    scored = docs.where(toxicity.held_out(F.col("doc_id"))).select("toxic", toxicity.score_column(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)


def test_mild_words_count_by_how_dense_they_are():
    rows = []
    for k in range(400):
        words = prose(k, 80).split()
        for at in (10, 25, 40, 55, 70) if k % 4 == 0 else (10,) if k % 12 == 1 else ():
            words[at] = "grumbler"  # a made-up mild insult, found in some ordinary texts too
        rows.append((" ".join(words), int(k % 4 == 0), "en"))
    scores = toxicity.score_texts(toxicity.train(rows[:300]), [text for text, _, _ in rows[300:]])
    assert sum((s >= toxicity.THRESHOLD) == bool(y) for s, (_, y, _) in zip(scores, rows[300:], strict=True)) >= 97


def test_archives_read_back(spark, tmp_path):
    long = "<p>" + "x" * 2000
    pages = [(1, "http://a/ b", long), (2, "http://b", long), (3, None, long), (4, "http://d", "short"), (5, "http://e", "short"), (6, "http://f", None)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = {r.page_id: r for r in warc.read_records(index, str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert bytes(rows[3].payload) == long.encode()
    chosen = warc.read_records(index.where("page_id = 4"), str(tmp_path), ["page_id", "payload"]).collect()
    assert [(r.page_id, bytes(r.payload)) for r in chosen] == [(4, b"short")]


def test_reading_tasks_grow_with_the_archive_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://{k}", prose(k, 400)) for k in range(40)], "page_id long, url string, html string")
    index = warc.write_archives(pages.coalesce(1), str(tmp_path))
    total = index.agg(F.sum("length")).first()[0]
    for stretch, tasks in ((total, 1), (total // 8, 8)):
        read = warc.read_records(index, str(tmp_path), ["page_id", "payload_digest"], stretch)
        assert read.rdd.getNumPartitions() in (tasks, tasks + 1)
        assert {r.page_id: r.payload_digest for r in read.collect()} == {
            k: hashlib.sha1(prose(k, 400).encode()).hexdigest() for k in range(40)}


def test_pseudonyms_are_valid_linked_and_one_to_one(spark):
    values = ["4111 1111 1111 1111", "2024-02-29", "10.0.0.255", "jo.doe7@mail.example.com", "+1 (212) 555-0100", "123-45-6789", "password=abcd1234efgh"]
    kept = ["4111 1111 1111 1112", "2024-02-30", "300.1.1.1", "plain words 42"]
    docs = spark.createDataFrame([(k, f"see {v}, and {v}.") for k, v in enumerate(values + kept)], "doc_id long, text string")
    done = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "key").collect()}
    for k, value in enumerate(values):
        first, second = done[k].removeprefix("see ").removesuffix(".").split(", and ")
        assert first == second != value
    assert [done[len(values) + k] for k in range(len(kept))] == [f"see {v}, and {v}." for v in kept]
    moved = spark.range(90).select(pseudonyms.permuted_number(F.col("id"), 10, 9, "key", "test").alias("v")).collect()
    assert sorted(r.v for r in moved) == list(range(90))


def test_phones_and_cards_of_all_lengths_are_replaced(spark):
    # Made-up numbers, and card numbers that are published for tests.
    values = ["212-555-0100", "1-212-555-0100", "+44 20 7946 0958", "+33 1 23 45 67 89", "+353 1 555 0100",
              "3782 822463 10005", "378282246310005", "4222222222222", "3056 930902 5904", "6304 0000 0000 0000 000"]
    text = [f"see {v}, and {v}." for v in values] + ["4111 1111 1111 1111 12 times", "2024-02-29 2024-03-01", "3782 822463 10006"]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    done = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "key").collect()}
    shape = lambda t: "".join("0" if c.isdigit() else c for c in t)
    for k, value in enumerate(values):
        first, second = done[k].removeprefix("see ").removesuffix(".").split(", and ")
        assert first == second != value and shape(first) == shape(value)
        if k >= 5:
            digits = [int(c) for c in reversed(first) if c.isdigit()]
            assert sum(d if at % 2 == 0 else sum(divmod(2 * d, 10)) for at, d in enumerate(digits)) % 10 == 0
    assert done[2].startswith("see +44 ") and done[4].startswith("see +353 ")
    rest = [done[len(values) + k] for k in range(3)]
    assert rest[0].endswith(" 12 times") and "4111 1111" not in rest[0]
    assert "2024-02-29" not in rest[1] and "2024-03-01" not in rest[1] and rest[2] == text[-1]


def test_licence_templates_and_phrases(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "See the MIT License and the mit license", "all rights", "x\nALL RIGHTS RESERVED.\ny",
             "permission is hereby granted free of charge to any person who obtains a copy of this software"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["cc-by-nc", "mit", "", "all-rights-reserved", "mit"]
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 2, 6) and rows[0].first_word is None


def test_wrapped_licence_notices_are_found(spark):
    text = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    assert licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == "bsd"


def test_licence_words_must_stand_together():
    index = licences.TemplateIndex(licences.TEMPLATES, {})
    for text, labels in {"We reserved all the seats. The rights of way were clear.": "", "All rights are reserved": "all-rights-reserved"}.items():
        assert licences.scan_text(text, index)[5] == labels


def test_filters_lose_no_template_of_any_length():
    # Made-up notices of 1 to 300 words, hidden whole or with gaps in other words.
    pick = random.Random(3)
    lengths = (1, 2, 3, 8, 20, 60, 300)
    templates = {f"t{n}": [prose(n, n)] for n in lengths}
    texts = []
    for k in range(60):
        gaps = pick.choice([0, 0.1, 0.3])
        kept = [w for w in templates[f"t{pick.choice(lengths)}"][0].split() if pick.random() >= gaps]
        texts.append(" ".join([prose(1000 + k, pick.randrange(200)), *kept, prose(2000 + k, pick.randrange(200))]))
    frequency = Counter(w for text in texts for w in set(licences.words_of(text)))
    index = licences.TemplateIndex(templates, frequency)
    found = 0
    for text in texts:
        words = licences.words_of(text)
        expected = set()
        for label, (notice,) in templates.items():
            wanted = Counter(licences.words_of(notice))
            reach = licences.reach_of(wanted.total())
            if any((Counter(words[k : k + reach]) & wanted).total() >= 0.8 * wanted.total() for k in range(len(words))):
                expected.add(label)
        found += len(expected)
        assert licences.scan_text(text, index)[5] == ",".join(sorted(expected))
    assert found > 60


def test_all_licences_of_a_block_are_found():
    index = licences.TemplateIndex(licences.TEMPLATES, {})
    for text, labels in {
        "All rights reserved. Licensed under CC BY 4.0": "all-rights-reserved,cc-by",
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-SA 4.0, written by Jo": "cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc,cc-by-sa",
        "Licensed under the Apache License, Version 2.0, and released in May": "apache",
        "Licensed under the Apache License, Version 2.0. Wort mit Wort": "apache",
    }.items():
        assert licences.scan_text(text, index)[5] == labels


def test_benchmark_items_with_other_values_are_found(spark):
    item = "Anna has 12 apples and gives 5 apples to a friend who already had 12 pears in the old basket"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, prose(1, 40) + " " + item + " " + prose(2, 40)), (2, item.replace("12", "30").replace("5", "7")),
         (3, item.replace("12 apples", "30 apples").replace("5", "7")), (4, prose(5, 300))], "doc_id long, text string")
    found = {r.doc_id: r.exact for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found.keys() == {1, 2} and found[1] and not found[2]


def test_similar_items_in_one_document_are_all_found(spark):
    item = "a train leaves at 9 and needs 3 hours for the way to the old harbour on the far side of the hills"
    similar = item.replace("9", "11").replace("3", "9")
    benchmark = spark.createDataFrame([(1, item), (2, similar)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(1, 30)} {item} {prose(2, 33)} {similar} {item.replace('9', '3')}")], "doc_id long, text string")
    assert {r.item_id for r in decontamination.contaminated(docs, benchmark).collect()} == {1, 2}


def test_an_item_given_twice_with_other_values_is_found(spark):
    item = "a train leaves at 9 and needs 3 hours for the 210 km to the old harbour on the far side of 2 hills"
    variants = [item.replace("9", a).replace("3", b).replace("210", c) for a, b, c in (("7", "4", "350"), ("8", "5", "440"))]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(1, 30)} {variants[0]} {prose(2, 33)} {variants[1]} {prose(3, 20)}")], "doc_id long, text string")
    assert [(r.item_id, r.exact) for r in decontamination.contaminated(docs, benchmark).collect()] == [(1, False)]


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("int(id % 8) a", "int(id div 8 % 8) b", "int(id div 64) c")
    rows = cells.select(hilbert_shards.hilbert_index([F.col(c) for c in "abc"], 3).alias("at"), "a", "b", "c").orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(x[1:], y[1:], strict=True)) == 1 for x, y in pairwise(rows))


def test_shards_are_even_and_can_be_written(spark, tmp_path):
    docs = spark.createDataFrame([(k, prose(k, k % 9), "en", f"s{k % 3}") for k in range(101)], "doc_id long, text string, lang string, source string")
    placed = hilbert_shards.shard_documents(docs, 4)
    slots = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [25, 25, 25, 26] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    hilbert_shards.write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 101


def test_texts_with_a_common_beginning_get_cells_of_their_own(spark):
    hosts = [f"https://example.org/{c}" for c in "abcd"]
    rows = spark.createDataFrame([(hosts[k % 4],) for k in range(80)] + [(None,)], "url string")
    cell = hilbert_shards.quantised(rows, ["url"])[0]
    assert {r.url: r.cell for r in rows.select("url", cell.alias("cell")).collect()} == dict(zip([None, *hosts], (0, 0, 1, 2, 3), strict=True))


def test_several_tasks_write_a_large_shard_in_order(spark, tmp_path):
    placed = spark.range(60_000).selectExpr("id AS doc_id", "int(id div 50000) AS shard", "int(id % 50000) AS slot")
    # Spark would give these few bytes to one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hilbert_shards.write_shards(placed.repartition(4), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert len(files) > 1
    slots = [r.slot for file in files for r in spark.read.parquet(str(file)).collect()]
    assert slots == list(range(50_000))
