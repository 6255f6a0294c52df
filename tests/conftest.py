"""Shared fixtures: one local Spark session and the salon test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["brides", "dresses", "seamstresses", "alterations", "alteration_requests", "rentals", "appointments", "alteration_completions", "rental_events", "appointment_changes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("atelier-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="atelier-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch():
    """A fresh folder for this test session's outputs."""
    return tempfile.mkdtemp(prefix="atelier-test-")
