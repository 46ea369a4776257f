"""Running sales totals that give up the past sales of erased customers.

Each micro-batch adds a version of the totals to the store, made from the version
before.  The store also keeps every batch's sales per customer.  When a customer
asks to be erased, their earlier sales are looked up there and taken back from
the totals; their later ones are left out.  Batches without a new request don't
read the history.  A batch that runs again builds its version anew from the one
before it, so repeats change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import MONEY
from cardflow.functions.scalars import email_key
from cardflow.sources.fs import list_children
from cardflow.streaming.stores import write_batch

GROUP = ["tran_year", "nationality"]
# Amounts that no decimal can hold are kept apart as doubles.
MEASURES = ["transactions", "amounts", "exact", "large_amounts", "large"]
TOTALS = "tran_year int, nationality string, transactions long, amounts long, exact decimal(38,2), " \
         "large_amounts long, large double"


def customer_sales(rows: DataFrame) -> DataFrame:
    """Sales per customer, year and country; a customer is an email without outer white space and case."""
    amount = F.col("tran_amount")
    money = amount.try_cast(MONEY)
    large = F.when(money.isNull(), amount)
    return rows.groupBy(email_key("email").alias("customer"), *GROUP).agg(
        F.count("*").alias("transactions"), F.count(amount).alias("amounts"),
        F.coalesce(F.sum(money), F.lit(0)).cast("decimal(38,2)").alias("exact"),
        F.count(large).alias("large_amounts"), F.coalesce(F.sum(large), F.lit(0.0)).alias("large"))


def _versions(spark: SparkSession, store: str, before: int | None) -> list[int]:
    numbers = [int(n.removeprefix("batch_id=")) for n in list_children(spark, f"{store}/totals")
               if n.startswith("batch_id=")]
    return sorted(n for n in numbers if before is None or n < before)


def _read(spark: SparkSession, store: str, part: str, versions: list[int], schema: str) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{store}/{part}/batch_id={n}" for n in versions])


def _negative(column: str) -> Column:
    value = -F.col(column)
    return (value.cast("decimal(38,2)") if column == "exact" else value).alias(column)


def next_totals(spark: SparkSession, store: str, requests: DataFrame, sales: DataFrame | None = None,
                before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The totals after new ``sales`` and all erasure requests so far, and the erased customers.

    ``requests`` has email.  ``before`` is the number of the batch that brings the sales.
    """
    versions = _versions(spark, store, before)
    erased = _read(spark, store, "erased", versions[-1:], "customer string")
    asked = requests.select(email_key("email").alias("customer")).where("customer is not null").distinct()
    new = asked.join(erased, "customer", "left_anti")
    everyone = erased.unionAll(new)
    parts = _read(spark, store, "totals", versions[-1:], TOTALS)
    if sales is not None:
        parts = parts.unionByName(sales.join(everyone, "customer", "left_anti").drop("customer"))
    if versions and not new.isEmpty():
        past = _read(spark, store, "sales", versions, f"customer string, {TOTALS}").join(new, "customer", "left_semi")
        parts = parts.unionByName(past.select(*GROUP, *[_negative(m) for m in MEASURES]))
    totals = parts.groupBy(*GROUP).agg(*[F.sum(m).alias(m) for m in MEASURES]).where("transactions > 0")
    return totals.withColumn("exact", F.col("exact").cast("decimal(38,2)")), everyone


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The emails of all requests in a folder; none before the first is written."""
    if not list_children(spark, folder):
        return spark.createDataFrame([], "email string")
    return spark.read.schema("email string").parquet(folder)


def totals_writer(store: str, requests: Callable[[], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Writes a micro-batch of detail rows to the store; ``requests`` reads the erasure requests so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stored first, so that the totals are made from the very rows the history keeps.
        write_batch(customer_sales(batch), batch_id, f"{store}/sales")
        sales = _read(spark, store, "sales", [batch_id], f"customer string, {TOTALS}")
        totals, erased = next_totals(spark, store, requests(), sales, batch_id)
        write_batch(erased, batch_id, f"{store}/erased")
        write_batch(totals, batch_id, f"{store}/totals")
    return write


def current_totals(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """(tran_year, nationality, transactions, total_sales) after all batches and all requests so far."""
    totals, _ = next_totals(spark, store, requests)
    exact = F.col("exact").cast("double")
    return totals.select(*GROUP, "transactions", F.when(F.col("amounts") > 0, F.when(
        F.col("large_amounts") > 0, exact + F.col("large")).otherwise(exact)).alias("total_sales"))
