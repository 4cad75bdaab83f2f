"""Cases at the edges of the inputs: large catalogues, missing bounds, malformed models and messages."""

import os

from clientscore.functions.payload import with_classification
from clientscore.jobs import batch
from clientscore.operators import fitting, recommend, scoring
from clientscore.streaming.jobs import StreamPaths, _read_batches
from conftest import data_dir


def test_catalogue_too_large_to_broadcast(spark, monkeypatch):
    products = spark.range(500).selectExpr("id AS product_id", "'p' AS product_name", "int(id % 2) AS income", "int(id % 3) AS accumulation", "float(id % 20 / 20) AS risk")
    requests = spark.range(40).selectExpr("id", "int(id % 2) AS income_investment", "int(id % 5) AS accumulation_investment", "float(id / 40) AS risk_propensity")
    small = recommend.recommend_products(requests, products)
    large = recommend.recommend_products(requests, recommend.KeyedCatalogue(products, broadcast_rows=10))
    assert small.count() == large.count() > 0 and small.exceptAll(large).count() == 0
    pairs = {r.id: r["count"] for r in small.groupBy("id").count().collect()}
    demand = {r.product_id: r.n_requests for r in recommend.product_demand(requests, products).collect()}
    monkeypatch.setattr(recommend, "RISKS_IN_STEP", 100)
    for rows in (10, 100_000):
        catalogue = recommend.KeyedCatalogue(products, broadcast_rows=rows)
        counts = {r.id: r.n_products for r in recommend.with_product_counts(requests, catalogue).collect()}
        assert counts == {i: pairs.get(i, 0) for i in range(40)} and (catalogue.steps > 1) == (rows == 10)
    large = recommend.KeyedCatalogue(products, broadcast_rows=10)
    assert {r.product_id: r.n_requests for r in recommend.product_demand(requests, products, large).collect()} == demand


def test_replay_without_bounds_covers_the_log(spark):
    base = data_dir("sf0.001")
    assert batch.replay_range_scoring(spark, base).count() == batch.score_requests_batch(spark, base).count()


def test_overlapping_replays_leave_one_score_for_each_record(spark):
    base = data_dir("sf0.001")
    first = batch.replay_range_scoring(spark, base, 0, 400).select("id")
    second = batch.replay_range_scoring(spark, base, 200, 600).select("id")
    scores = batch.replayed_scores(spark, base)
    assert first.intersect(second).count() > 0
    assert scores.count() == scores.select("id").distinct().count()
    assert first.union(second).join(scores, "id", "left_anti").count() == 0


def test_capture_goes_on_from_the_last_mark(spark, scratch_dir):
    base, marks = data_dir("sf0.001"), os.path.join(scratch_dir, "marks")
    assert batch.capture_new_records(spark, base, marks=marks).count() > 0
    assert batch.capture_new_records(spark, base, marks=marks).count() == 0
    assert batch.capture_new_records(spark, base, marks=marks).count() == 0


def test_text_after_the_object_is_rejected(spark):
    # Made-up payloads, most of them damaged on purpose.
    good = ['{"id":1}', ' {"id":1, "x":{"y":[{}]}}\n', '{"id":1,"t":"}{"}']
    bad = ['{"id":1}{"id":2}', '{"id":1} junk}', '{"id":1},{"id":2}', '{"id":1}}']
    rows = spark.createDataFrame([(t.encode(),) for t in good + bad], "value binary")
    reasons = [r._reason for r in with_classification(rows).collect()]
    assert reasons == [None] * len(good) + ["not_json"] * len(bad)


def test_gap_between_layers_makes_the_model_wrong(spark):
    weights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "model_weights.parquet"))
    assert scoring.validate_model(weights).where("NOT ok").count() == 0
    assert scoring.validate_model(weights.where("layer <> 2")).where("ok").count() == 0


def test_exponents_ignore_nan(spark):
    clean = spark.range(1, 400).selectExpr("float(exp(id / 100)) AS income", "float(id) AS wealth")
    odd = clean.unionByName(spark.sql("SELECT float('NaN') AS income, float('NaN') AS wealth"))
    assert fitting.fit_boxcox_lambdas(odd).collect() == fitting.fit_boxcox_lambdas(clean).collect()


def test_stored_batches_are_found_by_uri(spark, scratch_dir):
    spark.range(1).write.parquet(os.path.join(scratch_dir, "out", "scores"))
    fields = {name: f"file:{scratch_dir}/out" for name in StreamPaths.__dataclass_fields__}
    assert _read_batches(spark, StreamPaths(**fields), "scores", "id BIGINT").count() == 1
    assert _read_batches(spark, StreamPaths(**fields), "none", "id BIGINT").count() == 0
