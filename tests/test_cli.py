"""The command-line runner runs a job and stores its result."""

from __future__ import annotations

import os
import uuid

from atelier.cli import job_names, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    names = job_names()
    assert "available_dresses" in names and "stream_assign_alterations" in names
    assert not any(n.startswith("_") for n in names)


def test_writes_the_result(spark, scratch):
    out = os.path.join(scratch, f"report-{uuid.uuid4().hex}")
    main(["revenue_report", data_dir("sf0.001"), "--output", out])
    rows = spark.read.parquet(out).collect()
    assert sorted(r.month for r in rows) == list(range(14))
