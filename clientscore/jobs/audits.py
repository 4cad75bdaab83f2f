"""Jobs that review decisions and stored data: past scores, equal treatment, outdated recommendations, erasure.

Each takes (spark, base_dir) and returns its report; what else it writes lies in a fresh run folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.config import DEFAULT_CAP, FEATURES
from clientscore.operators import changes as CH
from clientscore.operators import erasure as E
from clientscore.operators import history as H
from clientscore.operators import messages as M
from clientscore.operators import recommend as REC
from clientscore.operators import records as R
from clientscore.operators import scoring as S
from clientscore.plans import scoring as PLAN
from clientscore.runtime import new_run_dir, spread_for_cpu, write_table
from clientscore.sources.tables import Tables


def _model(t: Tables) -> PLAN.RiskModel:
    return PLAN.RiskModel.load(t.scaler_stats, t.model_weights)


def rebuild_logged_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged score beside the one that today's network gives the record as it stood at that time."""
    t = Tables(spark, base_dir)
    model = _model(t)
    rows = write_table(H.records_when_scored(t.score_log, t.needs, t.needs_changes), os.path.join(new_run_dir(spark, "rebuild_scores"), "records"))
    entry = ("batch_id", "scored_at", "change_id", "outcome", "logged_risk", "logged_status")
    valid = spread_for_cpu(rows).where("outcome = 'rebuilt'")
    scored = S.score_risk(valid, model.means, model.scales, model.network, keep=entry, method=model.method)
    rebuilt = scored.select("id", *entry, F.col("risk_propensity").alias("rebuilt_risk"), F.col("financial_status").alias("rebuilt_status"))
    others = rows.where("outcome != 'rebuilt'").select("id", *entry)
    return rebuilt.unionByName(others, allowMissingColumns=True)


def gender_fairness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and product counts by gender, as they are and as they would be if only the gender were different.

    A missing gender is scored as 0 and has a row of its own; records with a gender other than 0 and 1 are left out.
    """
    t = Tables(spark, base_dir)
    model, catalogue = _model(t), REC.KeyedCatalogue(t.products)
    known = spread_for_cpu(t.needs).where("gender IS NULL OR gender IN (0, 1)").withColumn("stored_gender", F.col("gender"))
    features = R.prepare_features(known, model.income_lambda, model.wealth_lambda, extra=("stored_gender",))

    def scored(rows: DataFrame, *keep: str) -> DataFrame:
        return REC.with_product_counts(S.score_risk(rows, model.means, model.scales, model.network, keep=keep, method=model.method), catalogue)

    # Both scores are worked out in the same row, so the records aren't joined with themselves.
    first = scored(features, "stored_gender", *FEATURES).withColumnsRenamed({"risk_propensity": "risk", "n_products": "products"})
    swapped = scored(first.withColumn("gender", 1 - F.col("gender")), "stored_gender", "risk", "products")
    return swapped.groupBy(F.col("stored_gender").alias("gender")).agg(
        F.count("*").alias("n"),
        F.avg(F.col("risk").cast("double")).alias("mean_risk"),
        F.avg(F.col("risk_propensity").cast("double")).alias("swapped_mean_risk"),
        F.avg("products").alias("mean_products"),
        F.avg("n_products").alias("swapped_mean_products"),
        F.count_if(F.col("products") < F.col("n_products")).alias("n_fewer"),
        F.count_if(F.col("products") > F.col("n_products")).alias("n_more"),
    )


def recommendation_changes(spark: SparkSession, base_dir: str, pairs: str | None = None) -> DataFrame:
    """The recommendations to withdraw and to add after clients' records changed.

    `pairs` is the table of recommendations in force (id, product_id), such as this job wrote it last
    time; without it they are worked out from the stored records. Only changed records are scored anew.
    The recommendations after the changes are written too, and applying the same changes to them again
    changes nothing.
    """
    t = Tables(spark, base_dir)
    model, catalogue, run = _model(t), REC.KeyedCatalogue(t.products), new_run_dir(spark, "recommendation_changes")
    newest = write_table(CH.newest_changes(t.needs_changes), os.path.join(run, "changes"))

    def matching(records: DataFrame) -> DataFrame:
        return REC.recommend_products(PLAN.score_records(spread_for_cpu(records), model), catalogue)

    def in_force(how: str) -> DataFrame:
        """The pairs of changed (left_semi) or unchanged (left_anti) records."""
        ids = newest.select("id")
        if pairs is not None:
            return spark.read.parquet(pairs).select("id", "product_id").join(ids, "id", how)
        return matching(t.needs.join(ids, "id", how))

    new = write_table(matching(newest.where("NOT deleted")), os.path.join(run, "new_pairs"))
    sides = new.withColumn("side", F.lit(1)).unionByName(in_force("left_semi").withColumn("side", F.lit(-1)))
    net = sides.groupBy("id", "product_id").agg(F.sum("side").alias("side")).where("side != 0")
    stored = t.needs.select("id", F.col("client_id").alias("stored_client"))
    clients = newest.select("id", "deleted", "client_id").join(stored, "id", "left").select(
        "id", F.when(F.col("deleted"), F.col("stored_client")).otherwise(F.col("client_id")).alias("client_id")
    )
    action = F.when(F.col("side") > 0, "add").otherwise("withdraw")
    result = write_table(net.join(clients, "id").select("id", "product_id", action.alias("action"), "client_id"), os.path.join(run, "actions"))
    write_table(in_force("left_anti").unionByName(new), os.path.join(run, "pairs"))
    return result


def erase_deleted_records(
    spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP, quota_state: DataFrame | None = None, output: str | None = None
) -> DataFrame:
    """Writes the tables without the data of deleted records; returns how many rows each table lost for each record.

    The four tables go to the folder `output`, a fresh one if it isn't given, under their own names. There
    is also `quota_state`, with which the quota goes on as if no message had been erased; give it to the
    next run. The list of erased messages that the job works with holds numbers only.
    """
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "erasure")
    place = lambda name: os.path.join(output or run, f"{name}.parquet")
    deleted = write_table(E.deleted_records(t.needs_changes), os.path.join(run, "deleted"))
    ids = deleted.select("id")
    requests = write_table(M.classify_messages(t.notifications).where("reason IS NULL").drop("reason"), os.path.join(run, "requests"))
    messages = write_table(requests.join(ids, "id", "left_semi").select("seq", "id"), os.path.join(run, "messages"))
    kept_changes, old_changes = E.split_changes(t.needs_changes, deleted)
    erased = {
        "needs": t.needs.join(ids, "id", "left_semi"), "score_log": t.score_log.join(ids, "id", "left_semi"),
        "needs_changes": old_changes, "notifications": messages,
    }
    write_table(t.needs.join(ids, "id", "left_anti").select(*t.needs.columns), place("needs"))
    write_table(t.score_log.join(ids, "id", "left_anti").select(*t.score_log.columns), place("score_log"))
    write_table(kept_changes, place("needs_changes"))
    write_table(t.notifications.join(messages.select("seq"), "seq", "left_anti").select(*t.notifications.columns), place("notifications"))
    write_table(E.quota_without(requests, messages, cap, quota_state), place("quota_state"))
    report = None
    for name, rows in erased.items():
        counts = rows.groupBy("id").agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "id", "n_rows")
        report = counts if report is None else report.unionByName(counts)
    return write_table(report, os.path.join(run, "report"))
