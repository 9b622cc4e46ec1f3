"""The command-line entry point."""

import os
import tempfile

import pytest

from skyfold.__main__ import main
from tests.helpers import data_dir


def test_runs_a_job_and_writes_its_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="skyfold-cli-"), "kpi")
    assert main(["kpi_total_humidity", data_dir("sf0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].total_humidity is not None


def test_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", data_dir("sf0.001")])
    with pytest.raises(SystemExit):
        main(["_raw", data_dir("sf0.001")])
