"""Readers and writers for the job's operational systems: a JDBC database and a Kafka topic.

They need the JDBC driver or the Kafka connector on the cluster's classpath, and produce or take
DataFrames with the same columns as the Parquet tables, so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.functions import payload as P
from clientscore.operators.records import READ_COLUMNS
from clientscore.sources.tables import NEEDS_COLUMNS

#: More messages than a partition of a topic will ever have; there is room for a million partitions.
PARTITION_OFFSETS = 1 << 43


def read_needs_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "needs",
    properties: dict | None = None,
    id_range: tuple[int, int] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """The record table over JDBC, read in `num_partitions` parallel id ranges.

    With `id_range` only those ids are read (inclusive); the bounds go into each partition's
    WHERE clause, so the database does the filtering. Columns are cast to the declared types.
    """
    props = dict(properties or {})
    if id_range is None:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props).first()
        )
        lo, hi = bounds["lo"], bounds["hi"]
    else:
        lo, hi = id_range
    if lo is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [("id", "bigint"), *READ_COLUMNS, ("created_at", "timestamp")]))
    df = spark.read.jdbc(
        url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=props,
    ).where(F.col("id").between(int(lo), int(hi)))
    types = dict([("id", "bigint"), *READ_COLUMNS, ("created_at", "timestamp")])
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in NEEDS_COLUMNS])


def write_back_jdbc(
    spark: SparkSession,
    updates: DataFrame,
    url: str,
    table: str = "needs",
    staging: str = "needs_score_staging",
    properties: dict | None = None,
) -> None:
    """Update `risk_propensity` and `financial_status` by id, never inserting.

    The updates are written in parallel to a staging table (replaced on every call, so a retried
    batch writes the same rows), then one set-based MERGE runs in the database.
    """
    props = dict(properties or {})
    updates.select("id", "risk_propensity", "financial_status").write.mode("overwrite").jdbc(
        url, staging, properties=props
    )
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON t.id = s.id "
        "WHEN MATCHED THEN UPDATE SET risk_propensity = s.risk_propensity, financial_status = s.financial_status"
    )
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(merge)
        finally:
            stmt.close()
    finally:
        conn.close()


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic as a stream with the dump's columns."""
    return topic_messages(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def topic_messages(broker_rows: DataFrame) -> DataFrame:
    """Messages as a broker delivers them (partition, offset, key, value, and more) with the dump's columns.

    A broker knows no position across partitions. `seq` is made of the partition and then the offset: it
    names one message, and consecutive messages of a partition have consecutive numbers, so that the
    quota ranks them in blocks. Publishing keyed by client (see `publish_kafka`) keeps each client's
    requests in one partition, so the order in which they are admitted holds.
    """
    given = set(broker_rows.columns)
    optional = lambda name, kind: F.col(name) if name in given else F.lit(None).cast(kind)
    return broker_rows.select(
        (F.col("partition").cast("bigint") * PARTITION_OFFSETS + F.col("offset")).alias("seq"),
        F.col("key").alias("msg_key"),
        "value",
        optional("topic", "string").alias("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        optional("timestamp", "timestamp").alias("published_at"),
    )


def publish_kafka(requests: DataFrame, servers: str, topic: str) -> None:
    """Publish (id, client_id) rows as canonical JSON messages keyed by client."""
    requests.select(
        P.client_key(F.col("client_id")).alias("key"),
        P.canonical_payload(F.col("id"), F.col("client_id")).alias("value"),
    ).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
