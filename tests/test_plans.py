"""Physical plans: the shapes the jobs rely on at scale."""

import pytest

from skyfold import jobs
from skyfold.plans import marts as M
from skyfold.sources import tables
from tests.helpers import data_dir


MARTS = {"current_weather": M.current_weather, "daily_summary": M.daily_summary,
         "weather_trends": M.weather_trends, "air_quality": M.air_quality}


def _mart(spark, folder, name):
    return MARTS[name](M.stage_observations(tables.raw_table(spark, folder)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_newest_row_per_city_limits_before_the_shuffle(spark, folder):
    plan = _plan(_mart(spark, folder, "current_weather"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["current_weather", "daily_summary", "weather_trends", "air_quality", "flatten_observations",
     "deduplicate_observations", "pollution_episodes", "fill_missing_temperature"],
)
def test_no_python_in_the_data_path(spark, folder, name):
    plan = _plan(_mart(spark, folder, name) if name in MARTS else getattr(jobs, name)(spark, folder))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(_mart(spark, folder, "daily_summary"))
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    for unused in ("weather_icon_url", "moonrise", "sunrise", "co:", "latitude"):
        assert unused not in read


def test_daily_summary_aggregates_in_two_phases(spark, folder):
    plan = _plan(_mart(spark, folder, "daily_summary"))
    assert plan.count("HashAggregate") >= 2


def test_name_folding_runs_on_distinct_names_only(spark, folder):
    plan = _plan(jobs.city_name_variants(spark, folder))
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_trend_windows_partition_by_city_and_time_bucket(spark, folder):
    plan = _plan(_mart(spark, folder, "weather_trends"))
    windows = [line for line in plan.split("\n") if "Window [" in line and "lag(" in line]
    assert windows, "expected a lag window"
    for line in windows:
        assert "__b" in line.split("], [", 1)[1]


def test_no_frame_reaches_to_the_last_row(spark, folder):
    assert "unboundedfollowing" not in _plan(jobs.fill_missing_temperature(spark, folder)).lower()
