"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question that was given other
values keeps its template. The windows of a few words that start at every word of a
document are joined by the hash of their template with those of the benchmark items.
Last, the values behind the placeholders must correspond: one value of the item stands
for one value in the document throughout one occurrence. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table, stored, unused_name

WINDOW = 5
#: Share of an item's windows that a document must have.
LEAST_SHARE = 0.5
#: Texts with likely copies, at two numbers each, up to which they are broadcast to pick out
#: their words, about 100 MB; beyond, they are joined by a shuffle.
MOST_BROADCAST_TEXTS = 2_000_000
#: Words that are units when they follow a number.
UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|min|h|days?|weeks?|years?|hours?|minutes?|seconds?|miles?|dollars?|euros?|percent"

_NAME = "\u0002"
# Begins only where a word does, so that a very long word is read once, not from each of its characters.
_WINDOWS = rf"(?<!\S)\S++(?: \S++){{{WINDOW - 1}}}"


def plain_words(text: Column) -> Column:
    """The text's words in lower case with single spaces between them; a capitalised word
    inside a sentence, taken for a name, starts with a mark."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{Nd},;] )(?=\p{Lu}\p{Ll})", _NAME)
    return F.trim(F.lower(F.regexp_replace(named, rf"[^\p{{L}}\p{{Nd}}{_NAME}]+", " ")))


def template(words: Column) -> Column:
    """Plain words with placeholders for numbers, units after a number, and names."""
    typed = F.regexp_replace(words, r"\d\S*", "<number>")
    typed = F.regexp_replace(typed, rf"<number> (?:{UNITS})(?= |$)", "<number> <unit>")
    return F.when(words.rlike(rf"[\d{_NAME}]"), F.regexp_replace(typed, rf"{_NAME}\S+", "<name>")).otherwise(words)


def windows(texts: DataFrame) -> DataFrame:
    """The windows of ``texts(text, ...)``: its other columns, ``place`` (the first word's) and
    ``key``, a hash of the window's template. Texts of fewer words than a window have none.

    A text is cut into windows without overlap ``WINDOW`` times, beginning one word later
    each time.
    """
    others = [c for c in texts.columns if c != "text"]
    types = texts.select(*others, template(plain_words(F.col("text"))).alias("types"))
    starts = [F.struct(F.lit(k).alias("first"), F.regexp_replace("types", rf"^(?:\S+ ){{{k}}}", "").alias("rest")) for k in range(WINDOW)]
    shifted = types.select(*others, F.inline(F.array(*starts)))
    cut = shifted.select(*others, "first", F.posexplode(F.regexp_extract_all("rest", F.lit(_WINDOWS), 0)).alias("number", "window"))
    return cut.select(*others, (F.col("first") + F.col("number") * WINDOW).alias("place"), F.xxhash64("window").alias("key"))


def occurrences(docs: DataFrame, benchmark: DataFrame, least_share: float) -> DataFrame:
    """Where texts have the template of an item, or of ``least_share`` of its windows:
    (doc_id, text_hash, item_id, occurrence, n_windows, places), the last being pairs of a
    place in the text and one in the item."""
    items = windows(benchmark.where("item_id IS NOT NULL").select("item_id", "text")).distinct()
    sizes = items.groupBy("item_id").agg(F.count_distinct("place").alias("n_windows"))
    items = stored(items.withColumnRenamed("place", "item_place").join(sizes, "item_id"), "benchmark-windows")
    text = ["doc_id", "text_hash"]
    found = windows(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")).join(items, "key")
    # Windows of one occurrence start nearly as far from their places in the item.
    start = F.col("place") - F.col("item_place")
    by_start = Window.partitionBy(*text, "item_id").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(by_start) >= WINDOW, F.lit(False)).cast("int")
    return (
        found.withColumn("start", start).withColumn("apart", apart).withColumn("occurrence", F.sum("apart").over(by_start))
        .groupBy(*text, "item_id", "occurrence")
        .agg(F.max("n_windows").alias("n_windows"), F.collect_set(F.struct("place", "item_place")).alias("places"))
        .where(F.size(F.array_distinct(F.col("places.item_place"))) / F.col("n_windows") >= least_share)
    )


def found_items(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, text_hash, item_id, windows, share, exact) for every text that holds an item, by
    the rules of :func:`contaminated`. Texts are told apart by id and hash, so repeated and
    missing ids do no harm."""
    likely = stored(occurrences(docs, benchmark, least_share), "likely-copies")
    texts = likely.select(F.col("doc_id").alias("likely_id"), F.col("text_hash").alias("likely_hash")).distinct()
    texts = stored(texts, "likely-ids")
    if texts.count() <= MOST_BROADCAST_TEXTS:
        texts = F.broadcast(texts)
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    is_likely = hashed["doc_id"].eqNullSafe(texts["likely_id"]) & (hashed["text_hash"] == texts["likely_hash"])
    split = lambda frame, name: frame.withColumn(name, F.split(plain_words(F.col("text")), " ")).drop("text")
    words = stored(split(hashed.join(texts, is_likely, "left_semi").distinct(), "words"), "likely-texts")
    item_words = split(benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct(), "item_words")

    same_text = likely["doc_id"].eqNullSafe(words["doc_id"]) & (likely["text_hash"] == words["text_hash"])
    both = likely.join(words.select("doc_id", "text_hash", "words"), same_text).drop(words["doc_id"]).drop(words["text_hash"])
    both = both.join(item_words, "item_id")
    window = lambda array, place: F.slice(F.col(array), place + 1, WINDOW)
    compared = F.transform("places", lambda p: F.struct(
        p["item_place"].alias("item_place"),
        F.filter(F.arrays_zip(window("item_words", p["item_place"]).alias("a"), window("words", p["place"]).alias("b")),
                 lambda v: (v["a"] != v["b"]) | v["a"].rlike(rf"^[\d{_NAME}]")).alias("values"),
    ))
    # Where neither word has a placeholder, they can differ only if hashes collide.
    is_value = lambda v: v["a"].rlike(rf"^[\d{_NAME}]") | v["a"].rlike(f"^(?:{UNITS})$")
    real = F.filter(compared, lambda w: F.forall(w["values"], is_value))
    # The whole item, word for word, from where its first word would stand. Which words count
    # as names depends on what stands before the item.
    written = lambda words: F.replace(F.array_join(words, " "), F.lit(_NAME), F.lit(""))
    starts = F.array_distinct(F.transform("places", lambda p: p["place"] - p["item_place"]))
    length = F.size("item_words")
    is_copy = F.exists(starts, lambda at: F.when(at >= 0, written(F.slice("words", at + 1, length)) == written(F.col("item_words"))))
    judged = both.select(
        "doc_id", "text_hash", "item_id", "n_windows", F.coalesce(is_copy, F.lit(False)).alias("is_copy"),
        F.size(F.array_distinct(real["item_place"])).alias("windows"), F.array_distinct(F.flatten(real["values"])).alias("values"),
    )
    values, share, is_copy = F.col("values"), F.col("windows") / F.col("n_windows"), F.col("is_copy")
    one_to_one = (F.size(values) == F.size(F.array_distinct(values["a"]))) & (F.size(values) == F.size(F.array_distinct(values["b"])))
    return judged.where((share >= least_share) & (one_to_one | is_copy)).groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("windows").alias("windows"), F.max(share).alias("share"), F.max(is_copy).alias("exact")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold benchmark items: (doc_id, item_id, windows, share, exact).

    ``windows`` counts the item's windows found in one occurrence of it, and ``share``
    relates them to all its windows. ``exact`` says whether the whole item stands there
    word for word; otherwise its changed values correspond to the item's one to one within
    an occurrence. Items of fewer words than a window can't be found.

    Null and empty texts, and items without an id, are passed over. Rows that repeat an id
    and text count once; texts that share an id, or have none, are judged singly. Other
    columns are ignored; an empty table gives an empty one.
    """
    return found_items(docs, benchmark, least_share).drop("text_hash")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold benchmark items; all columns stay.

    Each text is judged by itself, also where ids repeat or are missing.
    """
    found = found_items(docs, benchmark).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    found = stored(found, "contaminated")
    if found.count() <= MOST_BROADCAST_TEXTS:
        found = F.broadcast(found)
    name = unused_name(docs, "text_hash")
    hashed = docs.withColumn(name, F.xxhash64("text"))
    is_found = hashed["doc_id"].eqNullSafe(found["found_id"]) & (hashed[name] == found["found_hash"])
    return hashed.join(found, is_found, "left_anti").drop(name)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
