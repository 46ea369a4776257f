"""Parsing, exploding and enriching hand-built messages, including broken ones."""

from cardflow.operators import aggregates, enrich, ingest
from cardflow.schema import ARCHIVE_COLUMNS, DETAIL_COLUMNS, TOPIC_SCHEMA

# Made-up payloads for the test: one edge case each (offset = line number).
PAYLOADS = [
    '{"results":[{"user":{"username":"a","registered":1420070399,"location":{"zip":12345}}}],'
    '"nationality":"IE","tran_detail":{"tran_card_type":["Visa"],"product_id":"P","tran_amount":100.0}}',
    '{"results":[{"user":{"username":"b","registered":1420070400}},{"user":{"username":"c",'
    '"registered":1420070400}}],"nationality":"FR","tran_detail":{"tran_card_type":["MasterCard"],'
    '"product_id":"P","tran_amount":50.0}}',
    '{"results":[],"nationality":"IE"}',
    '{"nationality":"IE"}',
    '{"results":[',
    '{"results":[{}],"nationality":"IE","tran_detail":{"tran_card_type":["Visa"],"product_id":"P",'
    '"tran_amount":10.0}}',
    '{"results":[{"user":{"username":"d","registered":1420070400}}],"tran_detail":'
    '{"tran_card_type":[],"product_id":"P"}}',
    '{"results":[{"user":{"username":"e","registered":1420070400,"location":{"zip":"D02"}}}],'
    '"nationality":"IE","tran_detail":{"tran_card_type":["Visa"],"product_id":"P","tran_amount":20.0}}',
    '{"results":[{"user":{"username":"f","registered":2147483648}}],"nationality":"IE",'
    '"tran_detail":{"tran_card_type":["Visa"],"product_id":"P","tran_amount":30.0}}',
    None,
]


def edge_records(spark):
    rows = [("t", 0, i + 1, None, p.encode() if p is not None else None, None, 0)
            for i, p in enumerate(PAYLOADS)]
    # An exact copy of a record, as overlapping exports produce.
    rows.append(rows[0])
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_parse_kinds(spark):
    parsed = ingest.parse_messages(edge_records(spark)).dropDuplicates(["offset"])
    kinds = {r["offset"]: (r["kind"], r["is_corrupt"]) for r in parsed.collect()}
    assert kinds[1] == ("ok", False)
    assert kinds[3] == ("no_results", False)
    assert kinds[4] == ("no_results", False)
    assert kinds[5] == ("unparsable", True)
    assert kinds[8] == ("damaged", True)
    assert kinds[9] == ("damaged", True)
    assert kinds[10] == ("null_value", False)


def test_transaction_rows_and_totals(spark):
    flat = ingest.flat_transactions(edge_records(spark))
    enriched = ingest.one_row_per(enrich.enrich_transactions(flat), ["topic", "partition", "offset", "pos"])
    assert enriched.columns[4:] == ARCHIVE_COLUMNS
    assert enriched.count() == 7
    detail = enrich.project_detail_rows(enriched)
    assert detail.columns[4:] == DETAIL_COLUMNS + ["tran_year"]
    years = {r[0]: r[1] for r in aggregates.count_by_year(detail).collect()}
    assert years == {2014: 1, 2015: 3, None: 2}
    countries = {r[0]: r[1] for r in aggregates.count_by_country(detail).collect()}
    assert countries == {"IE": 4, "FR": 2, None: 0}
    cards = {r[0]: r[1] for r in aggregates.count_by_card_type(detail).collect()}
    assert cards == {"Visa": 4, "MasterCard": 2, None: 0}
    first = enriched.where("offset = 1").first()
    assert first["tran_date"] == "2014-12-31 23:59:59"
    assert first["zip"] == 12345
    zip_row = enriched.where("offset = 8").first()
    assert zip_row["zip"] is None and zip_row["user_id"].startswith("e")
    no_user = enriched.where("offset = 6").first()
    assert no_user["user_id"] is None and no_user["tran_date"] is None
    empty_cards = enriched.where("offset = 7").first()
    assert empty_cards["tran_card_type"] is None and empty_cards["nationality"] is None


def test_tran_date_ignores_session_zone(spark):
    flat = ingest.flat_transactions(edge_records(spark))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = enrich.tran_date_and_year(flat).where("offset = 1").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0]["tran_date"] == "2014-12-31 23:59:59" and rows[0]["tran_year"] == 2014


def test_draws_in_range_and_stable_under_repartitioning(spark):
    flat = ingest.flat_transactions(edge_records(spark))
    a = enrich.derive_ids_and_amount(flat)
    b = enrich.derive_ids_and_amount(flat.repartition(5, "pos"))
    key = ["topic", "partition", "offset", "pos"]
    assert sorted(map(tuple, a.dropDuplicates(key).collect())) == \
        sorted(map(tuple, b.dropDuplicates(key).collect()))
    for r in a.collect():
        if r["user_id"] is not None:
            suffix = int(r["user_id"][len(r["username"]):])
            assert 0 <= suffix <= 1000
        if r["tran_amount"] is not None:
            assert 0 <= r["tran_amount"] <= r["amount_raw"]


def test_card_choice_is_one_of_the_candidates(spark):
    # Made-up messages with three card candidates, for the test.
    rows = [("t", 0, i, None,
             ('{"results":[{"user":{"username":"u"}}],"tran_detail":{"tran_card_type":'
              '["A","B","C"]}}').encode(), None, 0) for i in range(300)]
    recs = spark.createDataFrame(rows, TOPIC_SCHEMA)
    picked = enrich.pick_card_type(ingest.explode_users(ingest.parse_messages(recs)))
    counts = {r[0]: r[1] for r in picked.groupBy("tran_card_type").count().collect()}
    assert set(counts) == {"A", "B", "C"}
    assert all(60 <= c <= 140 for c in counts.values())


def test_invalid_utf8_does_not_stop_decoding(spark):
    # Made-up bytes that are not valid UTF-8.
    rows = [("t", 0, 1, None, b'{"nationality":"\xff\xfe"}', None, 0),
            ("t", 0, 2, None, b'{"nationality":"IE"}', None, 0),
            ("t", 0, 3, None, None, None, 0)]
    out = {r["offset"]: r["is_valid_utf8"]
           for r in ingest.decode_payload(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()}
    assert out == {1: False, 2: True, 3: None}


def test_one_pass_aggregates_equal_their_own_queries(spark):
    flat = ingest.flat_transactions(edge_records(spark))
    detail = enrich.project_detail_rows(enrich.enrich_transactions(flat)).dropDuplicates(
        ["topic", "partition", "offset", "pos"])
    tagged = aggregates.all_aggregates_one_pass(detail)
    years = {r["tran_year"]: r["measure"] for r in tagged.where("aggregate = 'year_count'").collect()}
    assert years == {2014: 1.0, 2015: 3.0, None: 2.0}
    sales = {r["tran_card_type"]: r["measure"]
             for r in tagged.where("aggregate = 'card_sales'").collect()}
    own = {r[0]: r[1] for r in aggregates.sales_by_card_type(detail).collect()}
    assert sales == own


def test_enrichment_plan_is_narrow_and_jvm_only(spark):
    enriched = enrich.project_detail_rows(enrich.enrich_transactions(
        ingest.flat_transactions(edge_records(spark))))
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # One JSON parse per payload: the parse is not copied into a pre-filter.
    assert plan.count("from_json") <= 1
