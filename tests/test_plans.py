"""Physical-plan shape of the per-site pipeline."""

import re

from panelcast.operators.panel import add_split, lagged_complete
from panelcast.plans.common import curated
from panelcast.plans.curation import chronological_split, count_series
from panelcast.plans.exploration import hour_of_day_profile
from panelcast.plans.features import feature_set
from panelcast.session import new_run_dir
from panelcast.sources.series_store import store_series


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_and_all_series_windows_take_two_exchanges(spark, sf_small):
    plan = _plan(chronological_split(spark, sf_small))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2, exchanges
    assert any("ts" in e for e in exchanges) and any("ts" not in e for e in exchanges)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counting_reads_only_the_needed_columns(spark, sf_small):
    plan = _plan(count_series(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"site_id:bigint", "district:string"} for s in schemas)


def test_stored_series_need_no_exchange_for_lags_positions_and_split(spark, sf_small):
    stored = store_series(curated(spark, sf_small), f"{new_run_dir(spark, 'test-series')}/rows")
    split = add_split(lagged_complete(stored))
    assert "Exchange" not in _plan(split) and split.count() == chronological_split(spark, sf_small).count()


def test_training_rows_are_stored_once_and_split_without_an_exchange(spark, sf_small):
    plan = _plan(feature_set(spark, sf_small).table)
    assert "Exchange hashpartitioning" not in plan and "Bucketed: true" in plan


def test_passes_over_the_feature_table_sort_no_rows(spark, sf_small):
    table = feature_set(spark, sf_small).table
    assert "Sort" not in _plan(table) and "Window" not in _plan(table)
    expected = add_split(table.drop("split"))
    assert table.select("site_id", "ts", "split").exceptAll(expected.select("site_id", "ts", "split")).isEmpty()


def test_profiles_read_the_collection_directly(spark, sf_small):
    plan = _plan(hour_of_day_profile(spark, sf_small))
    assert "ReadSchema" in plan and "ExistingRDD" not in plan
