"""The scoring job composed from the operators, for a topic dump or one micro-batch.

    dump -> classify (narrow) -> quota by client (one shuffle, bounded per client)
         -> semi-join records (one shuffle by id) -> features -> scale -> network (one projection)
         -> product counts (broadcast keyed catalogue, no shuffle)

Each stage is declared with DataFrames; Catalyst prunes the record columns to the ones used and
fuses features, scaling and the network into one code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientscore.config import DEFAULT_CAP, INCOME_LAMBDA, MAX_MODEL_WEIGHTS, WEALTH_LAMBDA
from clientscore.functions.network import DenseNetwork
from clientscore.operators import messages as M
from clientscore.operators import quota as Q
from clientscore.operators import records as R
from clientscore.operators import recommend as REC
from clientscore.operators import scoring as S
from clientscore.runtime import new_run_dir, write_table

RESULT_COLUMNS = ("id", "client_id", "risk_propensity", "financial_status", "n_products")


@dataclass(frozen=True)
class RiskModel:
    """Everything needed to turn a record into a score: lambdas, scaler and network."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    network: DenseNetwork
    income_lambda: float = INCOME_LAMBDA
    wealth_lambda: float = WEALTH_LAMBDA
    method: str = S.EXPRESSIONS

    @classmethod
    def load(
        cls, scaler_stats: DataFrame, model_weights: DataFrame, method: str = S.EXPRESSIONS, max_weights: int = MAX_MODEL_WEIGHTS
    ) -> "RiskModel":
        """Validate both tables and stop with an error when either is not usable.

        Both are parameters of the job, fetched once and validated with the rules of `validate_scaler`
        and `validate_model`. `method` says how to score (see `operators.scoring.score_risk`), and
        `max_weights` how large a network the executors can hold.
        """
        means, scales = S.load_scaler(scaler_stats)
        return cls(tuple(means), tuple(scales), S.load_network(model_weights, max_weights=max_weights), method=method)


def score_records(needs: DataFrame, model: RiskModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Network score of every valid record: id, risk_propensity, both categories, status (+ keep)."""
    feats = R.prepare_features(needs, model.income_lambda, model.wealth_lambda, extra=keep)
    return S.score_risk(feats, model.means, model.scales, model.network, keep=keep, method=model.method)


def score_and_count(needs: DataFrame, model: RiskModel, products: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """id, client_id, risk_propensity, financial_status and n_products of every valid record (+ keep)."""
    scored = score_records(needs, model, keep=("client_id", *keep))
    return REC.with_product_counts(scored, products).select(*RESULT_COLUMNS, *keep)


def admitted_requests(
    notifications: DataFrame, cap: int = DEFAULT_CAP, quota_state: DataFrame | None = None
) -> DataFrame:
    """Requests admitted by the lifetime quota (seq, id, client_id), optionally resuming saved counts.

    The parsed messages are written first, since the quota reads them twice and parsing costs most.
    """
    parsed = write_table(M.classify_messages(notifications), new_run_dir(notifications.sparkSession, "requests"))
    return Q.quota_admit(parsed.where("reason IS NULL"), cap, quota_state)


def scored_with_categories(
    notifications: DataFrame, needs: DataFrame, model: RiskModel, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Scored admitted records with the categories used for matching.

    The records found are dealt out again, since the admitted ids may all lie in a few splits of `needs`.
    """
    admitted = admitted_requests(notifications, cap)
    parts = int(needs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = R.lookup_needs(admitted, needs).repartition(parts, "id")
    return score_records(records, model, keep=("client_id",))


def admitted_without_score(notifications: DataFrame, needs: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Each distinct admitted id that yields no score, with why: unknown id or the record's reject reason."""
    admitted_ids = admitted_requests(notifications, cap).select("id").distinct()
    reasons = R.features_with_reason(needs).select("id", "reason", F.lit(True).alias("known"))
    found = admitted_ids.join(reasons, "id", "left").where("known IS NULL OR reason IS NOT NULL")
    return found.select("id", F.when(F.col("known").isNull(), "unknown_id").otherwise(F.col("reason")).alias("reason"))


def client_mismatch_requests(requests: DataFrame, needs: DataFrame) -> DataFrame:
    """Accepted requests whose sender client differs from the record's client (NULLs equal)."""
    rec = needs.select("id", F.col("client_id").alias("record_client_id"))
    return (
        requests.join(rec, "id")
        .where(~F.col("client_id").eqNullSafe(F.col("record_client_id")))
        .select("seq", "id", F.col("client_id").alias("message_client_id"), "record_client_id")
    )


def unknown_record_requests(requests: DataFrame, needs: DataFrame) -> DataFrame:
    """Accepted requests naming records that do not exist."""
    return requests.join(needs.select("id"), "id", "left_anti").select("seq", "id", "client_id")


def reject_counts_by_reason(notifications: DataFrame, needs: DataFrame) -> DataFrame:
    """Rows set aside per (source, reason): rejected messages and invalid records."""
    msgs = M.quarantine_bad_messages(notifications).select(F.lit("message").alias("source"), "reason")
    recs = R.reject_invalid_records(needs).select(F.lit("record").alias("source"), "reason")
    return msgs.unionByName(recs).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))


def funnel_from_outputs(
    classified: DataFrame, admitted: DataFrame, records: DataFrame, scored: DataFrame
) -> DataFrame:
    """Stage counts from the scoring job's written tables (classified rows may hold copies)."""
    spark = classified.sparkSession
    msg = classified.groupBy("seq").agg(F.max(F.col("reason").isNull().cast("int")).alias("ok")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("ok").alias("accepted")
    ).first()
    n_messages, n_accepted = msg["messages"], int(msg["accepted"] or 0)
    n_admitted = admitted.count()
    found = records.count()
    n_scored, n_pairs = scored.agg(F.count("*"), F.coalesce(F.sum("n_products"), F.lit(0))).first()
    rows = [
        ("messages", n_messages),
        ("accepted", n_accepted),
        ("rejected", n_messages - n_accepted),
        ("admitted", n_admitted),
        ("refused", n_accepted - n_admitted),
        ("found", found),
        ("scored", n_scored),
        ("invalid", found - n_scored),
        ("pairs", n_pairs),
    ]
    return spark.createDataFrame(rows, "stage STRING, n BIGINT")
