"""Structured Streaming jobs: the scoring stream and its companions.

Every job keeps its position and state in a checkpoint folder and writes each micro-batch's output
to a folder named after the batch id, replacing it when the batch is replayed, so a restart or a
retried batch never adds duplicates. Reading a job's output folder gives its final result.

Sources are streams with the columns of the topic dump: `file_stream` reads one file per delivered
chunk, `sources.connectors.kafka_topic_stream` a Kafka topic.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientscore.config import DEFAULT_CAP
from clientscore.functions import payload as P
from clientscore.operators import capture as CAP
from clientscore.operators import changes as CH
from clientscore.operators import messages as M
from clientscore.operators import records as R
from clientscore.operators import writeback as WB
from clientscore.plans import job as JOB
from clientscore.plans import scoring as PLAN
from clientscore.runtime import path_exists, spread_for_cpu, write_table
from clientscore.sources.models import ModelStore
from clientscore.sources.tables import SCHEMAS, Tables
from clientscore.streaming import models as MODELS
from clientscore.streaming import state as STATE
from clientscore.streaming.state import batch_dir


#: Rows of the table that marks the ids scored more than once; each row has 64 marks.
MARK_ROWS = 500_000


def file_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at `path` with the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its outputs."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(os.path.join(root, "checkpoint"), os.path.join(root, "output"))

    @property
    def state(self) -> str:
        """The job's own state, beside what Spark keeps in the checkpoint."""
        return os.path.join(self.checkpoint, "state")


def _writer(stream: DataFrame, sink: Callable[[DataFrame, int], None], paths: StreamPaths, name: str, mode: str = "append"):
    return stream.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", os.path.join(paths.checkpoint, name))


def _run(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], paths: StreamPaths, name: str, available_now: bool, mode: str = "append"
) -> None:
    """Give every micro-batch to `sink` until the source is drained."""
    writer = _writer(stream, sink, paths, name, mode)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        query = writer.start()
        query.processAllAvailable()
        query.stop()


def _read_batches(spark: SparkSession, paths: StreamPaths, name: str, schema: str) -> DataFrame:
    return _read_all(spark, os.path.join(paths.output, name), schema)


def _read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*names)


# --- quota and quarantine -------------------------------------------------------------------


def run_quota_stream(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, cap: int = DEFAULT_CAP, available_now: bool = True
) -> DataFrame:
    """Admit requests from a notification stream, counting each client's requests for life."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = STATE.admitted_before(batch.sparkSession, paths.state, batch_id)
        messages = STATE.new_messages(batch, paths.state, batch_id)
        classified, admitted = JOB.admit_messages(messages, lambda name: batch_dir(paths.output, name, batch_id), cap, before)
        STATE.save_admitted(admitted, paths.state, batch_id)
        STATE.save_positions(classified, paths.state, batch_id)

    _run(source, sink, paths, "quota", available_now)
    return read_admitted(spark, paths)


def read_admitted(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Everything the quota stream admitted so far."""
    return _read_batches(spark, paths, "admitted", "seq BIGINT, id BIGINT, client_id BIGINT")


# --- the scoring stream ---------------------------------------------------------------------


def run_scoring_stream(
    spark: SparkSession,
    tables: Callable[[], Tables],
    source: DataFrame,
    paths: StreamPaths,
    cap: int = DEFAULT_CAP,
    available_now: bool = True,
    write_back: Callable[[DataFrame, int], None] | None = None,
    with_outcomes: bool = False,
    models: ModelStore | None = None,
) -> DataFrame:
    """Run the scoring job on every micro-batch until the source is drained; returns all scored rows so far.

    `tables` opens the other tables, anew for each micro-batch; anything with the attributes needs,
    products, scaler_stats and model_weights will do. `write_back` updates the records from scored
    rows and the batch id, and must bear being called twice with the same batch. Without it the scores
    stay beside the records, and `read_records` returns both together. `with_outcomes` also writes what
    became of each message (`read_outcomes`). With `models` each micro-batch takes the version of the network
    that is in use when it starts (`read_scored_requests` tells which), otherwise all take `model_weights`.
    """
    _run(source, _scoring_sink(tables, paths, cap, write_back, with_outcomes, models), paths, "scoring", available_now)
    return read_scored(spark, paths)


def start_scoring_stream(
    tables: Callable[[], Tables], source: DataFrame, paths: StreamPaths, cap: int = DEFAULT_CAP, models: ModelStore | None = None
) -> StreamingQuery:
    """Start the scoring stream and return the running query, which goes on until it is stopped."""
    return _writer(source, _scoring_sink(tables, paths, cap, models=models), paths, "scoring").start()


def _scoring_sink(
    tables: Callable[[], Tables],
    paths: StreamPaths,
    cap: int,
    write_back: Callable[[DataFrame, int], None] | None = None,
    with_outcomes: bool = False,
    models: ModelStore | None = None,
) -> Callable[[DataFrame, int], None]:
    """The scoring job for one micro-batch."""
    if models is None:
        first = tables()
        stored = PLAN.RiskModel.load(first.scaler_stats, first.model_weights)
    else:
        versions = MODELS.ModelsOfBatches(models, paths.output)
    scores = STATE.newest_scores(paths.output)
    run_id = uuid.uuid4().hex

    def sink(batch: DataFrame, batch_id: int) -> None:
        now, spark = tables(), batch.sparkSession
        messages = STATE.new_messages(batch, paths.state, batch_id)
        attempt = JOB.Attempt.begin(messages, run_id, batch_id)
        attempt.log(spark, os.path.join(paths.output, "attempts"))
        model = stored if models is None else versions.take(now.scaler_stats, batch_id)
        place = lambda name: batch_dir(paths.output, name, batch_id)
        out = JOB.run_scoring_job(
            messages, now.needs, now.products, model, place,
            write_back=write_back and (lambda scored: write_back(scored, batch_id)),
            cap=cap, quota_state=STATE.admitted_before(spark, paths.state, batch_id), attempt=attempt,
        )
        scores.fold(spark, batch_id)
        if with_outcomes:
            write_table(JOB.request_outcomes(out.classified, out.admitted, out.records), place("outcomes"))
        STATE.save_admitted(out.admitted, paths.state, batch_id)
        STATE.save_positions(out.classified, paths.state, batch_id)

    return sink


def read_scored(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Scored rows of all micro-batches, one per id (repeats carry equal values)."""
    schema = "id BIGINT, client_id BIGINT, risk_propensity FLOAT, financial_status FLOAT, n_products BIGINT"
    return _read_batches(spark, paths, "scored", schema).dropDuplicates(["id"])


def read_pairs(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The pairs of all micro-batches, each once.

    Only a record that was scored more than once can have a pair twice, so all other pairs are returned as
    they were written, without a shuffle. Each id scored again sets a mark at a place given by its hash.
    The marks are broadcast and their number is fixed; ids that share a mark are compared too, which does no harm.
    """
    pairs = _read_batches(spark, paths, "pairs", "id BIGINT, product_id BIGINT")
    scored = _read_batches(spark, paths, "scored", "id BIGINT")
    place = F.xxhash64("id")
    row, bit = F.pmod(F.shiftrightunsigned(place, 6), F.lit(MARK_ROWS)), place.bitwiseAND(F.lit(63)).cast("int")
    again = scored.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(row.alias("row"), bit.alias("bit"))
    marks = F.broadcast(again.groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks")))
    marked = (row == marks["row"]) & (F.getbit(marks["marks"], bit) == 1)
    repeated = pairs.join(marks, marked, "left_semi").dropDuplicates(["id", "product_id"])
    return pairs.join(marks, marked, "left_anti").unionByName(repeated)


def read_records(spark: SparkSession, tables: Callable[[], Tables], paths: StreamPaths) -> DataFrame:
    """The records with the newest score that the stream gave them; all else is as stored."""
    return WB.write_back(tables().needs, STATE.newest_scores(paths.output).read(spark))


def read_request_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The scored rows, each with n_requests, the number of admitted messages that named it."""
    requests = read_admitted(spark, paths).groupBy("id").agg(F.count("*").alias("n_requests"))
    return requests.join(read_scored(spark, paths), "id")


def read_scored_requests(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each scored request with the version of the network that scored it: seq, id, model_version, risk_propensity."""
    requests = _read_batches(spark, paths, "admitted", "seq BIGINT, id BIGINT, batch_id BIGINT")
    scores = _read_batches(spark, paths, "scored", "id BIGINT, risk_propensity FLOAT, batch_id BIGINT")
    versions = _read_batches(spark, paths, MODELS.NAME, f"{MODELS.VERSIONS}, batch_id BIGINT")  # one row for each micro-batch
    joined = requests.join(scores, ["batch_id", "id"]).join(versions, "batch_id")
    return joined.select("seq", "id", F.col("version").alias("model_version"), "risk_propensity")


def read_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = (
        "batch_id BIGINT, admitted BIGINT, scored BIGINT, written_back BIGINT, pairs BIGINT, "
        "seconds DOUBLE, rows_per_s DOUBLE"
    )
    return _read_batches(spark, paths, "metrics", schema)


def read_progress(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All attempts at micro-batches in the form of `batch_runs`; failed ones have no end and no output."""
    attempts = _read_all(spark, os.path.join(paths.output, "attempts"), JOB.ATTEMPT)
    done = _read_batches(spark, paths, "metrics", JOB.METRICS).select("progress_id", "ended_at", F.col("scored").alias("output_rows"))
    return attempts.join(done, "progress_id", "left").select(*[c.split()[0] for c in SCHEMAS["batch_runs"].split(", ")])


# --- outcomes of all messages ---------------------------------------------------------------


def run_outcomes_stream(
    spark: SparkSession, tables: Callable[[], Tables], source: DataFrame, paths: StreamPaths, cap: int = DEFAULT_CAP, available_now: bool = True
) -> DataFrame:
    """Tell what becomes of every message of the topic, without scoring any; returns `read_outcomes`."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        place = lambda name: batch_dir(paths.output, name, batch_id)
        before = STATE.admitted_before(batch.sparkSession, paths.state, batch_id)
        classified, admitted = JOB.admit_messages(STATE.new_messages(batch, paths.state, batch_id), place, cap, before)
        records = R.features_with_reason(R.lookup_needs(admitted, tables().needs)).select("id", "reason")
        write_table(JOB.request_outcomes(classified, admitted, records), place("outcomes"))
        STATE.save_admitted(admitted, paths.state, batch_id)
        STATE.save_positions(classified, paths.state, batch_id)

    _run(source, sink, paths, "outcomes", available_now)
    return read_outcomes(spark, paths)


def read_outcomes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row for each message so far: seq, id, client_id and outcome."""
    return _read_batches(spark, paths, "outcomes", "seq BIGINT, id BIGINT, client_id BIGINT, outcome STRING")


# --- change log -----------------------------------------------------------------------------


def _changes(paths: StreamPaths) -> STATE.NewestRows:
    return STATE.NewestRows(paths.output, "changes", SCHEMAS["needs_changes"], ("change_id",))


def run_sync_stream(
    spark: SparkSession, tables: Callable[[], Tables], changes: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Follow the change log of the records, in any order; returns the records after all changes so far.

    The newest change of each record is remembered, deletions too, so an older one that comes later
    has no effect.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        _changes(paths).write(CH.newest_changes(batch), batch_id)

    _run(changes, sink, paths, "sync", available_now)
    return read_synced_records(spark, tables, paths)


def read_synced_records(spark: SparkSession, tables: Callable[[], Tables], paths: StreamPaths) -> DataFrame:
    """`needs` with the changes that the stream has seen."""
    return CH.apply_changes(tables().needs, _changes(paths).read(spark))


# --- per-minute load ------------------------------------------------------------------------


def run_requests_per_minute_stream(
    spark: SparkSession, source: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Accepted messages and distinct clients per minute, however late a message arrives.

    Each micro-batch writes how many messages it adds for each minute and client, and a minute's
    figures are the sum over all of them. So no task holds a minute's messages or clients.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = spread_for_cpu(STATE.new_messages(batch, paths.state, batch_id))
        messages = P.with_classification(rows.select("partition_id", "log_offset", "published_at", "value")).select(
            "partition_id", "log_offset", M.minute_of(F.col("published_at")).alias("minute"),
            F.col("_client_id").alias("client_id"), F.col("_reason").isNull().cast("int").alias("accepted"),
        )
        added = messages.dropDuplicates(["partition_id", "log_offset"]).groupBy("minute", "client_id", "partition_id").agg(
            F.sum("accepted").alias("n_messages"), F.max("log_offset").alias("log_offset")
        )
        added = write_table(added, batch_dir(paths.output, "minute_clients", batch_id))
        STATE.save_positions(added, paths.state, batch_id)

    _run(source, sink, paths, "per_minute", available_now)
    rows = _read_batches(spark, paths, "minute_clients", "minute TIMESTAMP, client_id BIGINT, n_messages BIGINT").where("n_messages > 0")
    clients = rows.groupBy("minute", "client_id").agg(F.sum("n_messages").alias("n"))
    return clients.groupBy("minute").agg(F.sum("n").alias("n_messages"), F.count("client_id").alias("n_clients"))


# --- insert capture -------------------------------------------------------------------------


def run_capture_stream(
    spark: SparkSession, inserts: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Publish one message per inserted record; the checkpoint remembers which files were read."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_table(CAP.to_messages(batch.select("id", "client_id")), batch_dir(paths.output, "topic", batch_id))

    _run(inserts, sink, paths, "capture", available_now)
    return _read_batches(spark, paths, "topic", "id BIGINT, msg_key BINARY, value BINARY").dropDuplicates(["id"])


# --- write-back -----------------------------------------------------------------------------


def run_write_back_stream(
    spark: SparkSession, tables: Callable[[], Tables], log_stream: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Write scores into the records as the log delivers them; returns the records.

    A streaming maximum over (batch_id, scored_at, risk, status) holds one row per record, so a log
    row only replaces a score when it is later in that order, in whatever order rows arrive.
    """
    valid = log_stream.where(F.col("risk_propensity").isNotNull() & ~F.isnan("risk_propensity"))
    current = valid.groupBy("id").agg(F.max(F.struct(*WB.ORDER_FIELDS)).alias("_best"))
    scores = STATE.newest_scores(paths.output, "latest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        scores.write(batch.select("id", "_best.risk_propensity", "_best.financial_status"), batch_id)

    _run(current, sink, paths, "write_back", available_now, mode="update")
    return WB.write_back(tables().needs, scores.read(spark))
