"""Batch jobs over a folder of tables: each takes (spark, base_dir) and returns its result.

These are the entry points a scheduler runs. Jobs whose purpose includes a durable side effect
(quarantine, write-back, published messages, a fitted model) write it under a fresh run folder
below `spark.checkpoint.dir` and return the result read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.config import DEFAULT_CAP
from clientscore.operators import capture as CAP
from clientscore.operators import changes as CH
from clientscore.operators import messages as M
from clientscore.operators import quota as Q
from clientscore.operators import recommend as REC
from clientscore.operators import records as R
from clientscore.operators import reports as REP
from clientscore.operators import runs as RUN
from clientscore.operators import scoring as S
from clientscore.operators import writeback as WB
from clientscore.operators import fitting as FIT
from clientscore.operators.changes import newest_rows
from clientscore.plans import job as JOB
from clientscore.plans import scoring as PLAN
from clientscore.runtime import checkpoint_root, new_run_dir, path_exists, spread_for_cpu, write_table
from clientscore.sources.tables import Tables


def _model(t: Tables, method: str = S.EXPRESSIONS) -> PLAN.RiskModel:
    return PLAN.RiskModel.load(t.scaler_stats, t.model_weights, method)


def _requests(t: Tables) -> DataFrame:
    return M.parse_notifications(t.notifications)


def _records(t: Tables) -> DataFrame:
    """The record table for jobs that score every record, spread over all cores."""
    return spread_for_cpu(t.needs)


# --- the topic dump -------------------------------------------------------------------------


def parse_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return _requests(Tables(spark, base_dir))


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.decode_messages(Tables(spark, base_dir).notifications)


def dedupe_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dedupe_notifications(Tables(spark, base_dir).notifications)


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages with their reason, written to a quarantine table."""
    rejected = M.quarantine_bad_messages(Tables(spark, base_dir).notifications)
    return write_table(rejected, os.path.join(new_run_dir(spark, "quarantine"), "quarantine"))


def rekey_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted requests republished keyed by client into a topic folder."""
    keyed = M.rekey_notifications(_requests(Tables(spark, base_dir)))
    return write_table(keyed, os.path.join(new_run_dir(spark, "rekey"), "topic"))


def payload_field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.payload_field_counts(Tables(spark, base_dir).notifications)


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.offset_gaps(Tables(spark, base_dir).notifications)


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.late_messages(Tables(spark, base_dir).notifications)


def repeated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.repeated_requests(_requests(Tables(spark, base_dir)))


def requests_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.requests_per_minute(t.notifications)


def distinct_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return M.distinct_clients_approx(t.notifications)


def heavy_hitter_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.heavy_hitter_clients(_requests(Tables(spark, base_dir)))


# --- quota ----------------------------------------------------------------------------------


def quota_admit(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return PLAN.admitted_requests(Tables(spark, base_dir).notifications, cap)


def client_request_counts(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return Q.client_request_counts(_requests(Tables(spark, base_dir)), cap)


def busiest_clients(spark: SparkSession, base_dir: str, top: int = 100, cap: int = DEFAULT_CAP) -> DataFrame:
    """The `top` clients by requests received; a top-k report, so the limit is the feature."""
    counts = Q.client_request_counts(_requests(Tables(spark, base_dir)), cap).where(F.col("client_id").isNotNull())
    ordered = counts.orderBy(F.col("received").desc(), F.col("client_id").asc()).limit(top)
    from pyspark.sql import Window

    return ordered.select(
        F.row_number().over(Window.orderBy(F.col("received").desc(), F.col("client_id").asc())).cast("int").alias("rank"),
        "client_id",
        "received",
        "admitted",
    )


def quota_state_update(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """The new per-client state, written as the saved state for the next run."""
    t = Tables(spark, base_dir)
    state = Q.quota_state_update(_requests(t), t.quota_state, cap)
    return write_table(state, os.path.join(new_run_dir(spark, "quota_state"), "quota_state"))


def quota_exhausted_clients(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    t = Tables(spark, base_dir)
    requests = write_table(_requests(t), new_run_dir(spark, "requests"))
    return Q.quota_exhausted_clients(requests, t.quota_state, cap)


# --- records and features -------------------------------------------------------------------


def scan_needs(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.scan_needs(Tables(spark, base_dir).needs)


def lookup_needs(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.lookup_needs(PLAN.admitted_requests(t.notifications, cap), t.needs)


def prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.prepare_features(Tables(spark, base_dir).needs)


def reject_invalid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid records with their reason, written to a reject table."""
    rejected = R.reject_invalid_records(Tables(spark, base_dir).needs)
    return write_table(rejected, os.path.join(new_run_dir(spark, "record_rejects"), "rejects"))


def boxcox_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.boxcox_features(Tables(spark, base_dir).needs)


def financial_status_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.financial_status_feature(Tables(spark, base_dir).needs)


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.feature_vectors(R.prepare_features(Tables(spark, base_dir).needs))


def needs_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.needs_null_report(Tables(spark, base_dir).needs)


# --- scaler, network, scores ----------------------------------------------------------------


def validate_scaler(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.validate_scaler(Tables(spark, base_dir).scaler_stats)


def validate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.validate_model(Tables(spark, base_dir).model_weights)


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    means, scales = S.load_scaler(t.scaler_stats)
    return S.scale_features(R.prepare_features(t.needs), means, scales)


def score_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return PLAN.score_records(_records(t), _model(t))


def score_risk_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """score_risk through the vectorised Arrow scorer, meant for networks too large to compile into
    expressions; it must agree with expression scoring."""
    t = Tables(spark, base_dir)
    return PLAN.score_records(_records(t), _model(t, S.UDF))


def explain_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    model = _model(t)
    parts = S.explain_scores(R.prepare_features(_records(t)), model.means, model.scales, model.network)
    names = F.broadcast(t.scaler_stats.select("feature_index", "feature"))  # one row for each model input, as loading has checked
    return parts.join(names, "feature_index").select("id", "feature_index", "feature", "contribution")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return REP.feature_drift(R.prepare_features(t.needs), t.scaler_stats)


def fit_scaler_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The refitted scaler, written as a new scaler version."""
    fitted = FIT.fit_scaler_stats(R.prepare_features(Tables(spark, base_dir).needs))
    return write_table(fitted, os.path.join(new_run_dir(spark, "scaler"), "scaler_stats"))


def fit_boxcox_lambdas(spark: SparkSession, base_dir: str) -> DataFrame:
    return FIT.fit_boxcox_lambdas(Tables(spark, base_dir).needs)


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return REP.score_histogram(score_risk(spark, base_dir))


def score_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return REP.score_quantiles_approx(score_risk(spark, base_dir))


def category_pair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return REP.category_pair_summary(score_risk(spark, base_dir))


# --- products -------------------------------------------------------------------------------


def product_catalogue_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return REC.product_catalogue_issues(Tables(spark, base_dir).products)


def recommendation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return REC.product_counts(PLAN.score_records(_records(t), _model(t)), t.products)


def recommend_products(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Recommendation pairs of the scored requests, written as a pairs table."""
    t = Tables(spark, base_dir)
    pairs = REC.recommend_products(PLAN.scored_with_categories(t.notifications, t.needs, _model(t), cap), t.products)
    return write_table(pairs, os.path.join(new_run_dir(spark, "recommendations"), "pairs"))


def product_demand(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    t = Tables(spark, base_dir)
    return REC.product_demand(PLAN.scored_with_categories(t.notifications, t.needs, _model(t), cap), t.products)


def client_product_shortlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five products for each client that come closest to the risk of its newest record."""
    t = Tables(spark, base_dir)
    newest = REC.newest_of_clients(PLAN.score_records(_records(t), _model(t), keep=("client_id", "created_at")))
    return write_table(REC.product_shortlists(newest, t.products), os.path.join(new_run_dir(spark, "shortlists"), "shortlists"))


def recommend_from_stored_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return WB.recommend_from_stored_scores(t.score_log, t.needs, t.products)


# --- write-back log -------------------------------------------------------------------------


def latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return WB.latest_scores(Tables(spark, base_dir).score_log)


def write_back_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records with the logged scores merged in, written as a new version of the table."""
    t = Tables(spark, base_dir)
    merged = WB.write_back_scores(t.needs, t.score_log)
    return write_table(merged, os.path.join(new_run_dir(spark, "write_back"), "needs"))


def client_latest_score(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return WB.client_latest_score(t.score_log, t.needs)


def unscored_records(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return WB.unscored_records(t.needs, t.score_log)


def scoring_latency_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return WB.scoring_latency_daily(t.score_log, t.needs)


# --- stream progress log --------------------------------------------------------------------


def batch_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RUN.batch_row_counts(Tables(spark, base_dir).batch_runs)


def batch_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return RUN.batch_throughput(Tables(spark, base_dir).batch_runs)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return RUN.run_summary(Tables(spark, base_dir).batch_runs)


# --- capture --------------------------------------------------------------------------------


def capture_new_records(
    spark: SparkSession, base_dir: str, high_water: int | None = None, marks: str | None = None
) -> DataFrame:
    """Publish messages for records above the high-water mark and store the new mark.

    `marks` is a folder that keeps the marks of all runs: give the same one each time, and a run goes
    on where the last one ended. Without it the new mark is stored beside the messages. The mark
    stays as it was when no record is new.
    """
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "capture")
    if high_water is None and marks is not None and path_exists(spark, marks):
        high_water = spark.read.parquet(marks).agg(F.max("high_water")).first()[0]
    published = write_table(CAP.capture_new_records(t.needs, high_water), os.path.join(run, "topic"))
    mark = published.agg(F.coalesce(F.max("id"), F.lit(high_water).cast("bigint")).alias("high_water"))
    write_table(mark, marks or os.path.join(run, "high_water"), mode="append")
    return published


def announce_missed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records never announced, republished as messages; returns the records."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "announce")
    missed = write_table(CAP.announce_missed_records(t.needs, _requests(t)), os.path.join(run, "missed"))
    write_table(CAP.to_messages(missed), os.path.join(run, "topic"))
    return missed


# --- the scoring job ------------------------------------------------------------------------


def _run_scoring_job(
    spark: SparkSession, t: Tables, job: str, cap: int, quota_state: DataFrame | None = None, with_pairs: bool = True
) -> JOB.ScoringOutputs:
    """The scoring job over the whole dump, with its outputs in a folder of their own.

    Scores reach the records through `write_back` of `operators.writeback`, which joins them by id.
    """
    run = new_run_dir(spark, job)
    place = lambda name: os.path.join(run, name)
    return JOB.run_scoring_job(
        t.notifications, t.needs, t.products, _model(t), place, cap=cap, quota_state=quota_state, with_pairs=with_pairs
    )


def score_requests_batch(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    return _run_scoring_job(spark, Tables(spark, base_dir), "score_requests", cap).scored


def score_requests_resume(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Continue from the saved per-client counts; also writes the new counts."""
    t = Tables(spark, base_dir)
    out = _run_scoring_job(spark, t, "score_requests_resume", cap, quota_state=t.quota_state)
    requests = out.classified.where("reason IS NULL").select("seq", "client_id").dropDuplicates(["seq"])
    state = Q.quota_state_update(requests, t.quota_state, cap)
    write_table(state, os.path.join(new_run_dir(spark, "quota_state"), "quota_state"))
    return out.scored


def _replays(spark: SparkSession, base_dir: str) -> str:
    """Where the replays of a data folder are kept."""
    digest = hashlib.sha256(os.path.normpath(base_dir).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "clientscore", "replays", digest)


def replay_range_scoring(
    spark: SparkSession, base_dir: str, seq_from: int | None = None, seq_to: int | None = None, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Rescore the requests admitted in [seq_from, seq_to].

    A missing bound is the start or the end of the log. Scores are stored by the message that asked for
    them: in `replayed_scores` this replay takes the place of all earlier ones in its range.
    """
    t = Tables(spark, base_dir)
    if seq_from is None or seq_to is None:
        lo, hi = t.notifications.agg(F.min("seq"), F.max("seq")).first()
        seq_from = (lo or 0) if seq_from is None else seq_from
        seq_to = (hi or 0) if seq_to is None else seq_to
    folder = _replays(spark, base_dir)
    attempt = JOB.Attempt.begin(t.notifications.where(F.col("seq").between(seq_from, seq_to)))
    run = attempt.progress_id
    out = JOB.run_scoring_job(
        t.notifications, t.needs, t.products, _model(t), lambda name: os.path.join(folder, name, f"run={run}"),
        cap=cap, seq_range=(seq_from, seq_to), attempt=attempt,
    )
    # The range is noted last, so that a replay that fails changes nothing.
    note = spark.createDataFrame([(run, seq_from, seq_to)], "run BIGINT, seq_from BIGINT, seq_to BIGINT")
    write_table(note.coalesce(1), os.path.join(folder, "ranges"), mode="append")
    return out.scored


def replayed_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scores of all replays of a data folder, one for each record.

    For every message only the last replay that covers it counts: a record that it could no longer
    score is gone, whatever earlier replays said.
    """
    folder = _replays(spark, base_dir)
    ranges = spark.read.parquet(os.path.join(folder, "ranges")).select("run", "seq_from", "seq_to")
    admitted = spark.read.parquet(os.path.join(folder, "admitted")).select("run", "seq", "id")
    # One row for each replay ever made, so the list of later ranges is short.
    later = F.broadcast(ranges.select(F.col("run").alias("later"), "seq_from", "seq_to"))
    covered = (F.col("later") > F.col("run")) & F.col("seq").between(F.col("seq_from"), F.col("seq_to"))
    valid = admitted.join(F.broadcast(ranges.select("run")), "run").join(later, covered, "left_anti")
    scored = spark.read.parquet(os.path.join(folder, "scored")).select("run", *PLAN.RESULT_COLUMNS)
    return newest_rows(scored.join(valid.select("run", "id").distinct(), ["run", "id"]), "run").select(*PLAN.RESULT_COLUMNS)


def rescore_all_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every valid record without the quota; write scores back and rejected records."""
    t = Tables(spark, base_dir)
    scored = PLAN.score_and_count(_records(t), _model(t), t.products)
    run = new_run_dir(spark, "rescore")
    result = write_table(scored, os.path.join(run, "scored"))
    write_table(WB.write_back(t.needs, result), os.path.join(run, "needs"))
    write_table(R.reject_invalid_records(t.needs), os.path.join(run, "record_rejects"))
    return result


def rescore_changed_records(
    spark: SparkSession, base_dir: str, since: dt.datetime | None = None, marks: str | None = None
) -> DataFrame:
    """Score the records that clients changed, as the change log left them.

    Give `since` to take only changes with a later time. Or give a folder as `marks`, the same one each
    time: a run then takes all that was committed after the run before, also changes whose time is
    earlier than others that were scored already. Without both every change counts.
    """
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "rescore_changed")
    after = None
    if marks is not None and path_exists(spark, marks):
        after = spark.read.parquet(marks).agg(F.max("last_change")).first()[0]
    current = write_table(CH.changed_records(t.needs_changes, since, after), os.path.join(run, "records"))
    scored = PLAN.score_and_count(spread_for_cpu(current), _model(t), t.products)
    result = write_table(scored, os.path.join(run, "scored"))
    write_table(WB.write_back(current, result), os.path.join(run, "needs"))
    write_table(R.reject_invalid_records(current), os.path.join(run, "record_rejects"))
    mark = t.needs_changes.agg(F.max("change_id").alias("last_change"), F.max("updated_at").alias("last_time"))
    write_table(mark, marks or os.path.join(run, "marks"), mode="append")
    return result


def daily_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return REP.daily_score_summary(PLAN.score_and_count(_records(t), _model(t), t.products, keep=("created_at",)))


def score_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh and stored score of the records that have a stored one; no other record is scored."""
    t = Tables(spark, base_dir)
    stored = t.needs.where("risk_propensity IS NOT NULL").withColumn("stored", F.col("risk_propensity"))
    return REP.score_changes(PLAN.score_records(spread_for_cpu(stored), _model(t), keep=("stored",)))


def admitted_without_score(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    t = Tables(spark, base_dir)
    return PLAN.admitted_without_score(t.notifications, t.needs, cap)


def client_mismatch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return PLAN.client_mismatch_requests(_requests(t), t.needs)


def unknown_record_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return PLAN.unknown_record_requests(_requests(t), t.needs)


def reject_counts_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return PLAN.reject_counts_by_reason(t.notifications, t.needs)


def scoring_funnel(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Reconcile one run of the scoring job: how many messages survive each stage.

    Every figure is counted from what the job wrote; pairs are the sum of the product counts.
    """
    out = _run_scoring_job(spark, Tables(spark, base_dir), "scoring_funnel", cap, with_pairs=False)
    return PLAN.funnel_from_outputs(out.classified, out.admitted, out.records, out.scored)
