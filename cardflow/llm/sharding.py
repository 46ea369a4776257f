"""Sharding along a Hilbert curve, so that readers can skip files by several columns.

Each metadata column is cut into cells that hold about equally many rows.  The
cells are the coordinates of a grid, and the Hilbert curve visits the whole
grid while every step goes to a neighbouring cell.  Documents sorted by their
place on the curve and cut into runs of equal length therefore share narrow
ranges of all columns at once.  A filter on any of them finds most shards out
of range by their minimum and maximum alone.

The order is total (curve, then doc_id), so a hot value is cut like any other run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.session import write_once
from cardflow.sources.tables import read_table

SHARDS = 40
CELL_BITS = 8  # 256 cells per column


def hilbert_index(cells: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    """Place on the curve of each row of ``cells``: (rows, columns) numbers below 2**bits.

    Works from the highest bit down.  A cell's position in each corner of the
    grid is mirrored or has its axes exchanged, as the curve turns there; what
    is left is a Gray code of the interleaved bits.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = axis >> level & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ turn) >> level & 1
    return index


def string_edges(rows: DataFrame, column: str) -> np.ndarray:
    """The strings at which a new cell begins, so that cells hold about equally many rows.

    The distinct whole strings are sorted and their rows counted up; a string's
    cell is the share of rows before it.  Null counts as an empty string.
    """
    value = F.coalesce(F.col(f"`{column}`"), F.lit("")).alias("_value")
    values = write_once(
        rows.groupBy(value).agg(F.count("*").alias("_n")).repartitionByRange("_value")
        .sortWithinPartitions("_value").withColumn("_at", F.monotonically_increasing_id()), "sharding"
    ).withColumn("_part", F.shiftright("_at", 33))
    sizes = values.groupBy("_part").agg(F.sum("_n").alias("_rows")).select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    through = F.sum("_n").over(Window.partitionBy("_part").orderBy("_at"))
    firsts = (values.withColumn("_through", through).join(sizes, "_part")
              .withColumn("_cell", F.expr(f"(_before + _through - _n) * {2 ** CELL_BITS} div _all"))
              .where("_cell > 0").groupBy("_cell").agg(F.min("_value").alias("_value")).collect())
    return np.array(sorted(r["_value"] for r in firsts), dtype=object)


def number_edges(rows: DataFrame, columns: list[str]) -> list[np.ndarray]:
    """Per column, the numbers after which a new cell begins; null counts as -1."""
    if not columns:
        return []
    shares = [i / 2 ** CELL_BITS for i in range(1, 2 ** CELL_BITS)]
    cuts = rows.agg(*[F.percentile_approx(ordered_number(c), shares).alias(f"c{i}")
                      for i, c in enumerate(columns)]).first()
    return [np.unique(np.array(cut or [], dtype=float)) for cut in cuts]


def ordered_number(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("double"), F.lit(-1.0))


def curve_places(rows: DataFrame, columns: list[str], out: str = "curve") -> DataFrame:
    """Input rows plus their place on the curve over ``columns`` (all rows shape its cells)."""
    strings = {c for c in columns if rows.schema[c].dataType.typeName() == "string"}
    numbers = [c for c in columns if c not in strings]
    found = dict(zip(numbers, number_edges(rows, numbers))) | {c: string_edges(rows, c) for c in strings}
    edges = [(found[c], "right" if c in strings else "left") for c in columns]

    @F.pandas_udf("bigint")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = np.column_stack([np.searchsorted(e, values.iloc[:, i].to_numpy(e.dtype), side)
                                 for i, (e, side) in enumerate(edges)])
        return pd.Series(hilbert_index(cells))

    return rows.withColumn(out, place(F.struct(*[
        (F.coalesce(F.col(f"`{c}`"), F.lit("")) if c in strings else ordered_number(c)).alias(f"v{i}")
        for i, c in enumerate(columns)])))


def shard_by_curve(rows: DataFrame, columns: list[str], shards: int = SHARDS) -> DataFrame:
    """Input rows plus shard and slot; shard sizes differ by one row at most.

    ``rows`` needs a doc_id and should hold metadata only: it's sorted as a
    whole.  Every row gets a place, repeated and null ones too.
    """
    ordered = write_once(
        curve_places(rows, columns, "_curve").repartitionByRange("_curve", "doc_id")
        .sortWithinPartitions("_curve", "doc_id")
        .withColumn("_at", F.monotonically_increasing_id()), "sharding")
    # The id's upper bits number the partition, its lower 33 bits the row inside.
    part, inside = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit(2 ** 33 - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = sizes.select(
        "_part", F.sum("_n").over(Window.orderBy("_part")).alias("_through"), "_n",
        F.sum("_n").over(Window.partitionBy()).alias("_all"))
    rank = F.col("_through") - F.col("_n") + inside
    return (ordered.join(before, part == F.col("_part"))
            .withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"cast(_rank * {shards} div _all as int)"))
            .withColumn("slot", F.expr(f"_rank - (shard * _all + {shards - 1}) div {shards}"))
            .select(*rows.columns, "shard", "slot"))


def number_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Input rows plus _copy: a number from 1 among the rows with the same keys, null ones too.

    Each input partition numbers its own rows and adds the number of copies in
    those before it, so no task gathers all rows of a frequent key.
    """
    marked = write_once(rows.withColumn("_part", F.spark_partition_id())
                        .withColumn("_at", F.monotonically_increasing_id()), "sharding")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (marked.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy("_at"))
    return (join_null_safe(marked.withColumn("_inside", inside), before, [*keys, "_part"], "inner")
            .withColumn("_copy", F.col("_before") + F.col("_inside"))
            .select(*rows.columns, "_copy"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows joined where all keys are equal or both null; the left side's keys are kept."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(f"`{k}`").eqNullSafe(F.col(f"`_right_{k}`")) for k in keys]
    return left.join(right, same, how).drop(*[f"_right_{k}" for k in keys])


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write whole documents as one folder per shard, in slot order; ``placed`` has their shards.

    A document takes the place of a row that equals it in doc_id and all other
    columns that both have.  Repeated rows take one place each.  A document
    without a place is an error.
    """
    keys = [c for c in docs.columns if c in placed.columns and c not in ("shard", "slot")]
    places = number_copies(placed.select(*keys, "shard", "slot"), keys)
    found = join_null_safe(number_copies(docs.drop("shard", "slot"), keys), places, [*keys, "_copy"], "left")
    missing = F.raise_error(F.lit("a document has no place in a shard")).cast("int")
    (found.withColumn("shard", F.coalesce("shard", missing)).drop("_copy")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, cut along a curve over source, language and length."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(data) + 16).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"))
    return shard_by_curve(rows, ["source", "lang", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
