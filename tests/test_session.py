"""The shared work folder, with and without spark.checkpoint.dir."""

import os
import subprocess
import sys

import pytest

from skyfold.session import shared_dir

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from skyfold.session import new_run_dir, shared_dir
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
first = shared_dir(spark)
assert first == shared_dir(spark) and "_skyfold" in first, first
spark.range(3).write.parquet(new_run_dir(spark, "trial"))
"""


def test_unset_folder_falls_back_to_the_warehouse(tmp_path):
    (tmp_path / "conf").mkdir()  # no default settings
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf")}
    subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path / "warehouse")], check=True, timeout=120, env=env)


def test_local_fallback_is_refused_on_a_cluster():
    class Conf:
        def get(self, key, default=None):
            return "/data/warehouse" if key.endswith("warehouse.dir") else default

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(ValueError):
        shared_dir(Session())
