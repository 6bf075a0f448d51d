"""Shared Spark session and helpers for the test suite.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; tests that read stored tables need it.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from feedlake import schemas

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="feedlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def landing_rows(spark, rows):
    """A landing DataFrame from (seq, system, 'YYYY-MM-DD HH:MM:SS', url, payload) tuples.

    Payloads that are dicts or lists are serialised to JSON text; strings are
    landed as they are.
    """
    out = []
    for seq, system, when, url, payload in rows:
        text = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        out.append((seq, system, ts(when), url, text, ts(when)))
    return spark.createDataFrame(out, schemas.LANDING)


def registry_rows(spark, rows):
    """A registry DataFrame from (system_key, discovery_url, enabled) tuples."""
    return spark.createDataFrame([(k, k.title(), "UTC", url, on) for k, url, on in rows], schemas.REGISTRY)
