"""The five sales aggregates over detail rows.

Each is a plain hash aggregate: Spark combines map-side before the shuffle,
so a hot key costs one partial row per task, not one row per transaction.
The same definitions run unchanged on a streaming DataFrame, where Spark
keeps the totals in the state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import money_sum


@dataclass(frozen=True)
class Aggregate:
    """One grouped measure: its name, keys, output column and expression."""
    name: str
    keys: tuple[str, ...]
    output: str
    kind: str          # 'count' of a column, or 'sum' of money
    column: str

    def measure(self) -> Column:
        if self.kind == "count":
            return F.count(F.col(self.column))
        return money_sum(F.col(self.column))


YEAR_COUNT = Aggregate("year_count", ("tran_year",), "tran_year_count", "count", "tran_amount")
COUNTRY_COUNT = Aggregate("country_count", ("nationality",), "tran_country_count", "count",
                          "nationality")
CARD_COUNT = Aggregate("card_count", ("tran_card_type",), "tran_card_type_count", "count",
                       "tran_card_type")
CARD_SALES = Aggregate("card_sales", ("tran_card_type",), "tran_card_type_total_sales", "sum",
                       "tran_amount")
YEAR_COUNTRY_SALES = Aggregate("year_country_sales", ("tran_year", "nationality"),
                               "tran_year_country_total_sales", "sum", "tran_amount")

ALL_AGGREGATES = [YEAR_COUNT, COUNTRY_COUNT, CARD_COUNT, CARD_SALES, YEAR_COUNTRY_SALES]


def aggregate(detail: DataFrame, spec: Aggregate) -> DataFrame:
    """Run one aggregate spec over detail rows (batch or streaming)."""
    return detail.groupBy(*spec.keys).agg(spec.measure().alias(spec.output))


def count_by_year(detail: DataFrame) -> DataFrame:
    """Sales per year, counting rows that carry an amount."""
    return aggregate(detail, YEAR_COUNT)


def count_by_country(detail: DataFrame) -> DataFrame:
    """Sales per nationality text; the null nationality counts 0."""
    return aggregate(detail, COUNTRY_COUNT)


def count_by_card_type(detail: DataFrame) -> DataFrame:
    """Sales per chosen card type; the null card type counts 0."""
    return aggregate(detail, CARD_COUNT)


def sales_by_card_type(detail: DataFrame) -> DataFrame:
    """Exact amount total per chosen card type."""
    return aggregate(detail, CARD_SALES)


def sales_by_year_country(detail: DataFrame) -> DataFrame:
    """Exact amount total per (year, nationality)."""
    return aggregate(detail, YEAR_COUNTRY_SALES)


def grouped_all(detail: DataFrame) -> DataFrame:
    """The four groupings of the five aggregates in one grouping-sets aggregate.

    One row per group with ``gid`` (``grouping_id`` over tran_year,
    nationality, tran_card_type; 1 = aggregated away) and every measure.
    Works in batch and, in update mode, on a stream.
    """
    keys = ["tran_year", "nationality", "tran_card_type"]
    return detail.groupingSets(
        [[F.col("tran_year")], [F.col("nationality")], [F.col("tran_card_type")],
         [F.col("tran_year"), F.col("nationality")]],
        *[F.col(k) for k in keys],
    ).agg(
        F.grouping_id(*[F.col(k) for k in keys]).alias("gid"),
        F.count("tran_amount").alias("n_amount"),
        F.count("nationality").alias("n_nationality"),
        F.count("tran_card_type").alias("n_card"),
        money_sum(F.col("tran_amount")).alias("sales"),
    )


# Which grouping (by grouping_id) and measure each aggregate reads from grouped_all.
SPLIT = {
    "year_count": (3, "n_amount"),
    "country_count": (5, "n_nationality"),
    "card_count": (6, "n_card"),
    "card_sales": (6, "sales"),
    "year_country_sales": (1, "sales"),
}
SPEC_BY_NAME = {spec.name: spec for spec in ALL_AGGREGATES}


def split_grouped(grouped: DataFrame, name: str) -> DataFrame:
    """One aggregate's rows, under its own key and measure names, from grouped_all."""
    gid, measure = SPLIT[name]
    spec = SPEC_BY_NAME[name]
    out = grouped.where(F.col("gid") == gid).select(
        *[F.col(k).cast("int").alias(k) if k == "tran_year" else F.col(k) for k in spec.keys],
        F.col(measure).alias(spec.output))
    return out


def tagged(per_aggregate: dict[str, DataFrame]) -> DataFrame:
    """Aggregates under their own names as one table: aggregate, three keys, measure (double)."""
    out = None
    for name, df in per_aggregate.items():
        spec = SPEC_BY_NAME[name]
        row = df.select(
            F.lit(name).alias("aggregate"),
            (F.col("tran_year") if "tran_year" in spec.keys else F.lit(None)).cast("int")
            .alias("tran_year"),
            (F.col("nationality") if "nationality" in spec.keys else F.lit(None)).cast("string")
            .alias("nationality"),
            (F.col("tran_card_type") if "tran_card_type" in spec.keys else F.lit(None))
            .cast("string").alias("tran_card_type"),
            F.col(spec.output).cast("double").alias("measure"))
        out = row if out is None else out.unionByName(row)
    return out


def all_aggregates_one_pass(detail: DataFrame) -> DataFrame:
    """All five aggregates from one scan and one shuffle, as one tagged table.

    A grouping-sets aggregate computes the four distinct groupings together;
    ``grouping_id`` tells which set a row belongs to, and the two card
    aggregates share one grouping.  The grouped rows are computed once and
    split five ways.
    """
    grouped = grouped_all(detail)
    tagged_rows = grouped.select(
        "tran_year", "nationality", "tran_card_type",
        F.explode(F.array(*[
            F.when(F.col("gid") == gid, F.struct(F.lit(name).alias("aggregate"),
                                                  F.col(measure).cast("double").alias("measure")))
            for name, (gid, measure) in SPLIT.items()])).alias("m"))
    return tagged_rows.where(F.col("m").isNotNull()).select(
        F.col("m.aggregate").alias("aggregate"),
        F.col("tran_year").cast("int").alias("tran_year"),
        "nationality", "tran_card_type",
        F.col("m.measure").alias("measure"))
