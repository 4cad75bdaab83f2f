"""The scoring job with all its outputs, for a whole topic dump or for one micro-batch of the topic.

Each step writes its table and the next one reads it, so every payload is parsed once and a lost
executor never sends the job back to the messages. All tables grow with the requests.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.config import DEFAULT_CAP
from clientscore.functions import payload as P
from clientscore.operators import quota as Q
from clientscore.operators import recommend as REC
from clientscore.operators import records as R
from clientscore.operators import scoring as S
from clientscore.plans import scoring as PLAN
from clientscore.runtime import spread_for_cpu, write_table

METRICS = (
    "progress_id BIGINT, run_id STRING, batch_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, input_rows BIGINT, admitted BIGINT, "
    "scored BIGINT, written_back BIGINT, pairs BIGINT, seconds DOUBLE, rows_per_s DOUBLE"
)
ATTEMPT = "progress_id BIGINT, run_id STRING, batch_id BIGINT, started_at TIMESTAMP, input_rows BIGINT"


@dataclass(frozen=True)
class Attempt:
    """One try at a batch of messages, as the progress log names it before any work is done."""

    progress_id: int
    run_id: str
    batch_id: int
    started_at: dt.datetime
    input_rows: int

    @classmethod
    def begin(cls, messages: DataFrame, run_id: str = "", batch_id: int = 0) -> "Attempt":
        """Counts the messages, copies once. The id is the time in microseconds, so later tries have greater ones."""
        now = time.time()
        n = messages.select("partition_id", "log_offset").distinct().count()
        return cls(int(now * 1e6), run_id, batch_id, dt.datetime.fromtimestamp(now), n)

    def log(self, spark: SparkSession, path: str) -> None:
        """Adds the attempt to the log at `path`."""
        row = (self.progress_id, self.run_id, self.batch_id, self.started_at, self.input_rows)
        write_table(spark.createDataFrame([row], ATTEMPT).coalesce(1), path, mode="append")


@dataclass
class ScoringOutputs:
    """Tables written by one run of the scoring job (each read back from its folder)."""

    classified: DataFrame
    admitted: DataFrame
    records: DataFrame
    scored: DataFrame


def admit_messages(
    messages: DataFrame,
    place: Callable[[str], str],
    cap: int = DEFAULT_CAP,
    quota_state: DataFrame | None = None,
    seq_range: tuple[int, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sets unusable messages aside and admits requests within the quota.

    `place` gives the folder of an output by its name. Writes and returns the classified messages and
    the admitted requests; the rejected messages are in `quarantine`.
    """
    rows = spread_for_cpu(messages.select("seq", "partition_id", "log_offset", "value"))
    classified = write_table(
        P.with_classification(rows).select(
            "seq", "partition_id", "log_offset", F.col("_id").alias("id"), F.col("_client_id").alias("client_id"),
            F.col("_reason").alias("reason"), F.when(F.col("_reason").isNotNull(), F.col("value")).alias("value"),
        ),
        place("classified"),
    )
    rejected = classified.where(F.col("reason").isNotNull()).select("seq", "reason", "value").dropDuplicates(["seq"])
    write_table(rejected, place("quarantine"))
    requests = classified.where(F.col("reason").isNull()).select("seq", "id", "client_id")
    admitted = Q.quota_admit(requests, cap, quota_state)
    if seq_range is not None:
        admitted = admitted.where(F.col("seq").between(*seq_range))
    return classified, write_table(admitted, place("admitted"))


def run_scoring_job(
    messages: DataFrame,
    needs: DataFrame,
    products: DataFrame,
    model: PLAN.RiskModel,
    place: Callable[[str], str],
    write_back: Callable[[DataFrame], None] | None = None,
    cap: int = DEFAULT_CAP,
    quota_state: DataFrame | None = None,
    seq_range: tuple[int, int] | None = None,
    attempt: Attempt | None = None,
    with_pairs: bool = True,
) -> ScoringOutputs:
    """Admits, scores and matches the requests in `messages`.

    Scores are written once, to `scored`. `write_back` is given these rows and updates the records by id;
    where it is missing, the records are read together with the scores (`operators.writeback.write_back`).
    Also written: records that can't be scored with the reason, recommendation pairs unless `with_pairs`
    is False, and one row of figures.
    """
    spark = messages.sparkSession
    attempt = attempt or Attempt.begin(messages)
    catalogue = REC.KeyedCatalogue(products)
    classified, admitted = admit_messages(messages, place, cap, quota_state, seq_range)
    # Requests mostly name recent records: their range of ids lets the scan skip the older ones.
    low, high, n_admitted = admitted.agg(F.min("id"), F.max("id"), F.count("*")).first()
    named = needs.where(F.col("id").between(low, high)) if low is not None else needs.limit(0)
    features = R.features_with_reason(R.lookup_needs(admitted, named), model.income_lambda, model.wealth_lambda, extra=("client_id",))
    records = write_table(features, place("records"))
    write_table(records.where(F.col("reason").isNotNull()).select("id", "reason"), place("record_rejects"))
    valid = spread_for_cpu(records).where(F.col("reason").isNull())
    scored = S.score_risk(valid, model.means, model.scales, model.network, keep=("client_id",), method=model.method)
    # The scored rows keep the record's categories, so the pairs need no second join.
    with_categories = write_table(
        REC.with_product_counts(scored, catalogue).select(
            *PLAN.RESULT_COLUMNS, "income_investment", "accumulation_investment", F.current_timestamp().alias("scored_at")
        ),
        place("scored"),
    )
    result = with_categories.select(*PLAN.RESULT_COLUMNS)
    if write_back is not None:
        write_back(result)
    if with_pairs:
        write_table(REC.recommend_products(with_categories, catalogue, each_once=True), place("pairs"))
    n_scored, n_pairs = result.agg(F.count("*"), F.coalesce(F.sum("n_products"), F.lit(0))).first()
    ended = dt.datetime.now()
    seconds = max((ended - attempt.started_at).total_seconds(), 1e-6)
    figures = (
        attempt.progress_id, attempt.run_id, attempt.batch_id, attempt.started_at, ended, attempt.input_rows,
        n_admitted, n_scored, n_scored, int(n_pairs), seconds, n_scored / seconds,
    )
    write_table(spark.createDataFrame([figures], METRICS).coalesce(1), place("metrics"))
    return ScoringOutputs(classified, admitted, records, result)


def request_outcomes(classified: DataFrame, admitted: DataFrame, records: DataFrame) -> DataFrame:
    """What became of every message: seq, id, client_id and outcome.

    The outcome is the first that applies: why the message was rejected, `over_quota`, `unknown_id`, why
    the record can't be scored, or `scored`. `records` has the id and reject reason of the records named.
    """
    messages = classified.select("seq", "id", "client_id", "reason").dropDuplicates(["seq"])
    in_quota = admitted.select("seq", F.lit(True).alias("in_quota"))
    found = records.select("id", F.col("reason").alias("record_reason"), F.lit(True).alias("found"))
    # Only admitted requests look for their record; rejected ones have no id.
    joined = messages.join(in_quota, "seq", "left").join(found, "id", "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("in_quota").isNull(), "over_quota")
        .when(F.col("found").isNull(), "unknown_id")
        .otherwise(F.coalesce("record_reason", F.lit("scored")))
    )
    return joined.select("seq", "id", "client_id", outcome.alias("outcome"))
