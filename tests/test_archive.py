"""Archive jobs: the reduced archive leaks no secret, committed files only are reread."""

import glob
import os
import random
from cardflow.operators.baskets import bought_together
from cardflow.plans import transactions
from cardflow.schema import SECRET_COLUMNS


def test_reduced_archive_has_no_secret_values(spark, sf001, tmp_path):
    out = str(tmp_path / "reduced")
    rows = transactions.archive_without_secrets(spark, sf001, out_dir=out)
    assert not set(SECRET_COLUMNS) & set(rows.columns)
    secrets = set()
    for r in transactions.enrich_transactions(spark, sf001).select(*SECRET_COLUMNS).collect():
        secrets.update(v for v in r if v)
    text = "".join(open(f, encoding="utf-8", errors="replace").read()
                   for f in glob.glob(os.path.join(out, "*.json")))
    assert secrets and not any(s in text for s in secrets)
    assert rows.count() == transactions.enrich_transactions(spark, sf001).count()


def test_large_baskets_are_paired_in_full(spark):
    rows = [("all", str(p)) for p in range(40)] + [("few", "1"), ("few", "2"), ("one", "1")]
    df = spark.createDataFrame(rows, "username string, product_id string")
    pairs = {(r["product_a"], r["product_b"]): r for r in bought_together(df, block=7).collect()}
    assert len(pairs) == 40 * 39 // 2
    assert (pairs["1", "2"]["buyers"], pairs["1", "2"]["lift"]) == (2, 2 * 3 / (3 * 2))
