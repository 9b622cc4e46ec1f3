"""Backups of a table that grows by loads: what is stored, restored and refused."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import types as T

from skyfold.sources import storage
from skyfold.sources.backup import Backups
from tests.helpers import norm

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType()), T.StructField("name", T.StringType())])
LOADS = {
    "x": [(1, None, 2.5, " Ash "), (1, None, 2.5, " Ash "), (2, float("nan"), None, "é")],
    "y": [(3, -0.0, 1e300, None), (None, None, None, "")],
    "z": [(4, 1.0, 1.0, "later")],
}


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def backed_up(spark):
    folder = tempfile.mkdtemp(prefix="skyfold-backup-")
    backups, states, so_far = Backups(spark, f"{folder}/backups", SCHEMA), {}, []
    for key, held in LOADS.items():
        storage.write_load(spark.createDataFrame(held, SCHEMA), f"{folder}/table", key)
        so_far = so_far + held
        states[backups.take(f"{folder}/table")] = sorted((tuple(norm(v) for v in r) for r in so_far), key=repr)
    return folder, backups, states


def test_every_backup_restores_in_any_order_and_twice(backed_up):
    folder, backups, states = backed_up
    assert backups.finished() == sorted(states) and len(states) == 3
    for i, number in enumerate([3, 1, 2, 1]):
        assert rows(backups.restore(number, f"{folder}/restored-{i}")) == states[number]


def test_a_backup_without_new_loads_stores_no_rows(backed_up):
    folder, backups, states = backed_up
    number = backups.take(f"{folder}/table")
    assert not glob.glob(f"{backups.rows_dir}/{number}/load=*")
    assert rows(backups.restore(number, f"{folder}/restored-again")) == states[3]


def test_unfinished_and_damaged_backups_are_refused_whole(spark):
    folder = tempfile.mkdtemp(prefix="skyfold-backup-")
    backups = Backups(spark, f"{folder}/backups", SCHEMA)
    assert backups.finished() == []
    for key, held in LOADS.items():
        storage.write_load(spark.createDataFrame(held, SCHEMA).coalesce(1), f"{folder}/table", key)
        backups.take(f"{folder}/table")
    os.remove(f"{backups.lists_dir}/3/_SUCCESS")  # as if the third had stopped half-way
    os.remove(glob.glob(f"{backups.rows_dir}/2/load=y/*.parquet")[0])
    for number in (2, 3, 9):
        with pytest.raises(ValueError):
            backups.restore(number, f"{folder}/refused")
    assert not os.path.exists(f"{folder}/refused")
    assert backups.restore(1, f"{folder}/restored").count() == 3
    assert backups.take(f"{folder}/table") == 4 and glob.glob(f"{backups.rows_dir}/4/load=*") == [f"{backups.rows_dir}/4/load=z"]
