"""Shards cut along a Hilbert curve.

Several metadata columns are each reduced to a few cells of about equal row counts. A
Hilbert curve through the grid of cells puts rows that are alike in all of them next to
each other, so a run of the curve covers a small range of every column, and the files
written for it can be skipped by filters on any. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table, stored

SHARDS = 40
#: Each column is reduced to two to the power of this many cells.
BITS = 4
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """The curve as a machine that reads one bit of every coordinate at a time.

    Entry ``state * 2**dimensions + bits`` of the first list is the next digit of the
    position, and of the second list the next state. A state is a corner where the
    curve enters the cube and the direction in which it crosses.
    """
    corners = 1 << dimensions

    def turned(bits: int, by: int) -> int:
        by %= dimensions
        return (bits >> by | bits << (dimensions - by)) & (corners - 1)

    gray = [k ^ k >> 1 for k in range(corners)]
    place = {code: k for k, code in enumerate(gray)}
    enters = [0] + [gray[2 * ((k - 1) // 2)] for k in range(1, corners)]
    crosses = [0] + [((k if k % 2 else k - 1) ^ (k + 1 if k % 2 else k)).bit_length() - 1 for k in range(1, corners)]
    digits, states = [], []
    for state in range(corners * dimensions):
        entry, direction = divmod(state, dimensions)
        for bits in range(corners):
            digit = place[turned(bits ^ entry, direction + 1)]
            next_entry = entry ^ turned(enters[digit], -(direction + 1))
            digits.append(digit)
            states.append(next_entry * dimensions + (direction + crosses[digit] % dimensions + 1) % dimensions)
    return digits, states


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """Position of a cell on the curve, from coordinates of ``bits`` bits each."""
    n = len(cells)
    digits, states = (F.array(*[F.lit(x) for x in table]) for table in curve_steps(n))

    def step(at: Column, bit: Column) -> Column:
        corner = reduce(
            lambda a, b: a + b,
            [F.call_function("shiftright", cell.cast("int"), bit).bitwiseAND(F.lit(1)) * (1 << k) for k, cell in enumerate(cells)],
        )
        entry = at["state"] * (1 << n) + corner + 1
        return F.struct(
            F.element_at(states, entry).alias("state"),
            (at["place"] * (1 << n) + F.element_at(digits, entry)).alias("place"),
        )

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("place"))
    return F.aggregate(F.array(*[F.lit(b) for b in reversed(range(bits))]), start, step)["place"]


def _rows_before(numbered: DataFrame, rows: str) -> DataFrame:
    """For each ``_part`` of a table in order: the sum of ``rows`` in the parts before it
    (``_before``) and in all (``_total``). One row for each partition: small enough for a
    single task."""
    parts = numbered.groupBy("_part").agg(F.sum(rows).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    return parts.select("_part", before.alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_total"))


def _text_bounds(df: DataFrame, name: str, cells: int) -> list[str]:
    """Texts that cut the column into at most ``cells`` runs of about equal row counts, each
    run ending with a bound. Whole texts are compared, counted once for each different one."""
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_text")).agg(F.count("*").alias("_n"))
    ordered = stored(counts.repartitionByRange("_text").withColumn("_part", F.spark_partition_id()), "text-order")
    so_far = F.sum("_n").over(Window.partitionBy("_part").orderBy("_text")) + F.col("_before")
    cell = F.call_function("div", so_far * cells, F.col("_total"))
    placed = ordered.join(F.broadcast(_rows_before(ordered, "_n")), "_part").select("_text", cell.alias("_cell"))
    return [r.bound for r in placed.where("_cell > 0").groupBy("_cell").agg(F.min("_text").alias("bound")).collect()]


def quantised(df: DataFrame, columns: Sequence[str], bits: int = BITS) -> list[Column]:
    """Each column's cell number, with bounds at quantiles of the whole table. Nulls are
    in cell 0."""
    kinds, cells = dict(df.dtypes), 1 << bits
    shares = [k / cells for k in range(1, cells)]
    values = {c: F.col(c) if kinds[c] == "string" else F.col(c).cast("double") for c in columns}
    numbers = [c for c in columns if kinds[c] != "string"]
    found = df.agg(F.count("*"), *[F.percentile_approx(values[c], shares, 10_000).alias(f"q{k}") for k, c in enumerate(numbers)]).first()
    bounds = {c: found[f"q{k}"] for k, c in enumerate(numbers)} | {
        c: _text_bounds(df, c, cells) for c in columns if kinds[c] == "string"}
    return [
        reduce(lambda a, b: a + b, [F.coalesce((values[c] > F.lit(q)).cast("int"), F.lit(0)) for q in sorted(set(bounds[c] or []))], F.lit(0))
        for c in columns
    ]


def assign_shards(rows: DataFrame, columns: Sequence[str], tie: str, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, in the order of the curve through ``columns``.

    Shards are runs of the curve whose row counts differ by one at most; ``slot`` counts
    from 0 within a shard. Rows of one cell are ordered by ``tie``, so a cell that holds
    much of the table is cut too. Columns already called shard or slot are replaced.
    Repeated rows each get a slot, and an empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    placed = rows.withColumn("_curve", hilbert_index(quantised(rows, columns, bits), bits))
    ordered = placed.repartitionByRange("_curve", tie).sortWithinPartitions("_curve", tie)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored(ordered.select(*rows.columns, F.spark_partition_id().alias("_part"), within.alias("_row")), "curve-order")
    return (
        numbered.join(F.broadcast(_rows_before(numbered.withColumn("_one", F.lit(1)), "_one")), "_part")
        .withColumn("shard", F.expr(f"int((_before + _row) * {shards} div _total)"))
        .withColumn("slot", F.expr(f"_before + _row - (shard * _total + {shards} - 1) div {shards}"))
        .select(*rows.columns, "shard", "slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Writes one folder of Parquet files for each shard, in the order of the slots. Tasks
    take equal runs of the slots, so several write a large shard."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every document's place: doc_id, size (UTF-8 bytes of the text and 16 for the row),
    text_crc32, law ("rows": counts at most one apart), shard, slot, grown_shard (null, as
    places depend on all rows). Sources, languages and sizes are kept together."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = stored(
        docs.select("doc_id", "source", "lang", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
        "shard-metadata",
    )
    return assign_shards(rows, ["source", "lang", "size"], "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all documents."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
