"""Record-level reports add up to the whole topic."""

from pyspark.sql import functions as F

from cardflow.plans import records, transactions


def test_corrupt_report_accounts_for_every_record(spark, sf001):
    report = records.corrupt_record_report(spark, sf001).agg(
        *[F.sum(c).alias(c) for c in ["records", "null_values", "unparsable", "damaged",
                                      "no_results", "transactions"]]).first()
    kinds = {r["kind"]: r["count"]
             for r in transactions.parse_messages(spark, sf001).groupBy("kind").count().collect()}
    assert report["records"] == sum(kinds.values())
    assert report["null_values"] == kinds.get("null_value", 0)
    assert report["unparsable"] == kinds.get("unparsable", 0)
    assert report["damaged"] == kinds.get("damaged", 0)
    assert report["transactions"] == transactions.enrich_transactions(spark, sf001).count()


def test_each_record_lands_in_one_lane(spark, sf001, tmp_path):
    out = str(tmp_path / "quarantine")
    bad = records.quarantine_bad_records(spark, sf001, out_dir=out)
    clean = spark.read.parquet(f"{out}/lane=clean")
    total = transactions.decode_payload(spark, sf001).count()
    assert bad.count() + clean.count() == total
    assert bad.join(clean, ["topic", "partition", "offset"]).count() == 0
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "corrupt", "no_results"}
    assert bad.where("reason = 'null_value'").where(F.col("value").isNotNull()).count() == 0


def test_text_variants_groups_case_and_space(spark):
    from cardflow.operators.variants import text_variants
    # Made-up country texts for the test: three forms of IE, two of FR, one DE, a null.
    texts = ["IE", "IE", "ie", " IE", "FR", "fr\t", "DE", None]
    df = spark.createDataFrame([(t,) for t in texts], "nationality string")
    got = {(r["norm"], r["nationality"]): (r["transactions"], round(r["share"], 6))
           for r in text_variants(df, "nationality").collect()}
    assert got == {("IE", "IE"): (2, 0.5), ("IE", "ie"): (1, 0.25), ("IE", " IE"): (1, 0.25),
                   ("FR", "FR"): (1, 0.5), ("FR", "fr\t"): (1, 0.5)}
