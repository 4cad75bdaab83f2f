"""The change log over several micro-batches and runs, model versions, shortlists and explanations."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from clientscore.functions.network import forward_numpy
from clientscore.jobs import batch, fitting
from clientscore.operators import recommend
from clientscore.operators import records as R
from clientscore.operators import scoring as S
from clientscore.sources.models import ModelStore
from clientscore.sources.tables import SCHEMAS, Tables
from clientscore.streaming import jobs as SJ
from clientscore.streaming import state as STATE
from conftest import data_dir

T = dt.datetime(2026, 3, 1)


def _change(change_id, i, age, deleted=False, hours=0):
    record = (None,) * 12 if deleted else (age, 1, 2, 0.5, None, 10.0, 5.0, 1, 0, None, 7, T)
    return (change_id, i, deleted, T + dt.timedelta(hours=hours), *record)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_last_change_wins_in_any_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(STATE, "FOLDED_EVERY", 2)
    base, log = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "log")
    needs = [(i, 20, *(None,) * 10, T) for i in range(5)]
    spark.createDataFrame(needs, SCHEMAS["needs"]).write.parquet(os.path.join(base, "needs.parquet"))
    changes = [_change(1, 1, 30), _change(2, 1, 0, deleted=True), _change(3, 2, 31), _change(4, 2, None), _change(5, 3, 0, deleted=True),
               _change(6, 3, 33), _change(7, 9, 40), _change(8, 8, 0, deleted=True)]
    random.Random(1).shuffle(changes)
    changes = changes[::-1] + changes[:4]
    for k in range(0, len(changes), 3):
        spark.createDataFrame(changes[k : k + 3], SCHEMAS["needs_changes"]).coalesce(1).write.parquet(os.path.join(log, f"part-{k:02d}"))
        paths = SJ.StreamPaths.under(os.path.join(scratch_dir, "job"))
        out = SJ.run_sync_stream(spark, lambda: Tables(spark, base), SJ.file_stream(spark, log + "/*", "needs_changes"), paths)
    assert {r.id: r.age for r in out.collect()} == {0: 20, 2: None, 3: 33, 4: 20, 9: 40} and out.count() == 5


def test_late_changes_are_scored_in_the_next_run(spark, scratch_dir):
    base, marks = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "marks")
    source = Tables(spark, data_dir("sf0.001"))
    for name in ("products", "scaler_stats", "model_weights"):
        getattr(source, name).write.parquet(os.path.join(base, f"{name}.parquet"))
    log = os.path.join(base, "needs_changes.parquet")
    add = lambda *rows: spark.createDataFrame(rows, SCHEMAS["needs_changes"]).write.mode("append").parquet(log)
    run = lambda **options: sorted(r.id for r in batch.rescore_changed_records(spark, base, **options).collect())
    add(_change(1, 1, 30, hours=5), _change(2, 2, 30, hours=9), _change(2, 2, 30, hours=9))
    assert run(marks=marks) == [1, 2] and run(marks=marks) == []
    # Committed later than the others, with an earlier time.
    add(_change(3, 3, 30, hours=1), _change(4, 1, 0, deleted=True, hours=9))
    assert run(marks=marks) == [3] and run(marks=marks) == []
    assert run() == [2, 3] and run(since=T + dt.timedelta(hours=2)) == [2] and run(since=T + dt.timedelta(hours=9)) == []


def test_only_a_better_model_is_promoted(spark, scratch_dir):
    base, models = data_dir("sf0.01"), os.path.join(scratch_dir, "models")
    store, stored = ModelStore(spark, models), Tables(spark, base).model_weights
    assert store.current_version() is None and store.current_weights(stored) is stored
    first = fitting.promote_risk_model(spark, base, models).first()
    assert first.n_train > first.n_test > 0 and first.promoted == (first.retrained_mae < first.current_mae)
    # A network that gives every record the same score is beaten.
    flat = spark.createDataFrame([(1, 0, s, 0.0, "linear") for s in range(-1, 9)], SCHEMAS["model_weights"])
    store.promote(store.save(flat))
    second = fitting.promote_risk_model(spark, base, models).first()
    assert second.promoted and second.retrained_mae == first.retrained_mae
    version = store.current_version()
    assert S.load_network(store.current_weights(stored)).n_inputs == 9
    # The same data gives the same network again, which isn't better.
    third = fitting.promote_risk_model(spark, base, models).first()
    assert not third.promoted and abs(third.current_mae - second.retrained_mae) < 1e-6 and store.current_version() == version


def test_contributions_agree_with_separate_passes(spark):
    t = Tables(spark, data_dir("sf0.001"))
    means, scales = S.load_scaler(t.scaler_stats)
    net = S.load_network(t.model_weights)
    scaled = {r.id: r.scaled for r in S.scale_features(R.prepare_features(t.needs), means, scales).collect()}
    ids = sorted(scaled)
    x = np.array([scaled[i] for i in ids])
    whole = forward_numpy(net, x)
    want = np.empty_like(x)
    for k in range(9):
        without = x.copy()
        without[:, k] = 0
        want[:, k] = whole - forward_numpy(net, without)
    out = batch.explain_risk_scores(spark, data_dir("sf0.001")).collect()
    got = {(r.id, r.feature_index): r.contribution for r in out}
    assert len(out) == x.size and np.allclose([[got[i, k] for k in range(9)] for i in ids], want, atol=1e-9)
    assert {r.feature for r in out} == {r.feature for r in t.scaler_stats.collect()}


def test_shortlist_of_a_large_catalogue(spark):
    products = spark.range(400).selectExpr("id AS product_id", "concat('p', id) AS product_name", "int(id % 2) AS income", "int(id % 3) AS accumulation", "float(id % 20 / 20) AS risk")
    requests = spark.range(60).selectExpr("id", "id + 100 AS client_id", "int(id % 2) AS income_investment", "int(id % 5) AS accumulation_investment", "float(id / 60) AS risk_propensity")
    small = _rows(recommend.product_shortlists(requests, products))
    large = recommend.KeyedCatalogue(products, broadcast_rows=10)
    assert _rows(recommend.product_shortlists(requests, products, catalogue=large)) == small
    pairs = recommend.recommend_products(requests, products).groupBy("id").agg(F.least(F.count("*"), F.lit(5)).alias("n"))
    assert len(small) == pairs.agg(F.sum("n")).first()[0]
