"""Each query against its DuckDB restatement over the same tables."""

import pytest

from clientscore.jobs import audits as A
from clientscore.jobs import batch as B
from clientscore.jobs import streams as ST
from clientscore.jobs.expected_sql import EXPECTED_SQL
from compare import compare_frames, duckdb_connection
from conftest import data_dir

STREAM_QUERIES = {name for name in EXPECTED_SQL if name.endswith("_stream")}
BATCH_QUERIES = sorted(set(EXPECTED_SQL) - STREAM_QUERIES)


def _check(spark, name, base):
    fn = next(getattr(jobs, name) for jobs in (B, A, ST) if hasattr(jobs, name))
    got = fn(spark, base).toPandas()
    expected = duckdb_connection(base).execute(EXPECTED_SQL[name]).fetchdf()
    problems = compare_frames(got, expected)
    assert not problems, f"{name}: {problems}"


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_sql_small(spark, name):
    _check(spark, name, data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(STREAM_QUERIES))
def test_stream_matches_sql_small(spark, name):
    _check(spark, name, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "name", [
        "parse_notifications", "quarantine_bad_messages", "quota_admit", "score_requests_batch", "write_back_scores",
        "sync_needs_stream", "rescore_changed_records", "request_outcomes_stream", "client_product_shortlist",
        "rebuild_logged_scores", "gender_fairness_report", "recommendation_changes", "erase_deleted_records", "overdue_requests_stream",
    ]
)
def test_query_matches_sql_odd_rows(spark, name):
    import os

    _check(spark, name, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
