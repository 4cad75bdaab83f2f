"""Declared schemas of the job's tables and readers that apply them.

Tables are read with a fixed schema, never inferred, so that a changed file fails loudly and
the Parquet scan prunes columns and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "notifications": (
        "seq BIGINT, msg_key BINARY, value BINARY, topic STRING, partition_id INT, "
        "log_offset BIGINT, published_at TIMESTAMP"
    ),
    "needs": (
        "id BIGINT, age INT, gender INT, family_members INT, financial_education FLOAT, "
        "risk_propensity FLOAT, income FLOAT, wealth FLOAT, income_investment INT, "
        "accumulation_investment INT, financial_status FLOAT, client_id BIGINT, created_at TIMESTAMP"
    ),
    "score_log": (
        "id BIGINT, risk_propensity FLOAT, financial_status FLOAT, batch_id BIGINT, scored_at TIMESTAMP"
    ),
    "batch_runs": (
        "progress_id BIGINT, run_id STRING, batch_id BIGINT, started_at TIMESTAMP, "
        "ended_at TIMESTAMP, input_rows BIGINT, output_rows BIGINT"
    ),
    "quota_state": "client_id BIGINT, admitted INT, last_batch_id BIGINT, updated_at TIMESTAMP",
    "needs_changes": (
        "change_id BIGINT, id BIGINT, deleted BOOLEAN, updated_at TIMESTAMP, age INT, gender INT, family_members INT, "
        "financial_education FLOAT, risk_propensity FLOAT, income FLOAT, wealth FLOAT, income_investment INT, "
        "accumulation_investment INT, financial_status FLOAT, client_id BIGINT, created_at TIMESTAMP"
    ),
    "products": "product_id BIGINT, product_name STRING, income INT, accumulation INT, risk FLOAT",
    "scaler_stats": "feature_index INT, feature STRING, mean DOUBLE, scale DOUBLE",
    "model_weights": "layer INT, unit INT, source INT, weight DOUBLE, activation STRING",
}

NEEDS_COLUMNS = [c.strip().split(" ")[0] for c in SCHEMAS["needs"].split(",")]


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the job's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The job's inputs under one folder, each read once per instance with its declared schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
