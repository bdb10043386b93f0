"""Shared fixtures: one local Spark session and helpers that build stage tables."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="creasebook-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("creasebook-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="creasebook-test-")


def write_stage(spark, folder: str, files, requests=None, people=None) -> str:
    """Write a ``match_files`` table (and optional companions) under ``folder``.

    ``files`` holds ``(path, landed_at, body)``; a body that is not a string is
    serialised as JSON.
    """
    rows = [
        (p, datetime.fromisoformat(t) if isinstance(t, str) else t, b if isinstance(b, str) else json.dumps(b))
        for p, t, b in files
    ]
    spark.createDataFrame(rows, "path string, landed_at timestamp, body string").write.mode("overwrite").parquet(
        f"{folder}/match_files.parquet"
    )
    req_schema = (
        "request_id bigint, requested_at timestamp, year int, event_name string, team1 string, team2 string"
    )
    spark.createDataFrame(requests or [], req_schema).write.mode("overwrite").parquet(
        f"{folder}/scorecard_requests.parquet"
    )
    people_schema = "person_id string, name string, full_name string, born date, role string"
    spark.createDataFrame(people or [], people_schema).write.mode("overwrite").parquet(f"{folder}/people.parquet")
    return folder


def rows(df, *order):
    """Collect as plain dicts, sorted by the given columns for stable comparison."""
    out = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        out.sort(key=lambda r: tuple("" if r[c] is None else str(r[c]) for c in order))
    return out
