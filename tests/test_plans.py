"""Physical plan shape: no Python UDFs, no shuffle where none is needed, pushdown."""

from __future__ import annotations

import pytest

from tabprep.plans import analytics, exports, history, listing_jobs, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [listing_jobs.feature_stage, listing_jobs.prepare_stage, listing_jobs.label_encode, reports.listing_profile,
        reports.batch_quality_report, analytics.vocabulary_drift, analytics.unknown_equipment_terms,
        exports.csv_scan, exports.csv_line_validation, exports.rename_fuzzy, history.rescrape_change_counts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [listing_jobs.prepare_stage, listing_jobs.feature_stage, listing_jobs.date_features,
                                 listing_jobs.keyword_flags, listing_jobs.cast_to_double],
                         ids=lambda j: j.__name__)
def test_narrow_stages_do_not_shuffle(spark, small_tables, job):
    plan = plan_of(job(spark, small_tables))
    assert "Exchange" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = plan_of(listing_jobs.feature_stage(spark, small_tables))
    assert "PushedFilters: [IsNotNull(door_count)" in plan.replace("\n", " ") or "IsNotNull(door_count)" in plan
    pruned = plan_of(listing_jobs.select_columns(spark, small_tables))
    assert "title" not in pruned.split("ReadSchema")[1].split("\n")[0]


def test_vocabulary_counts_are_one_aggregation(spark, small_tables):
    from tabprep.operators.encoding import category_counts

    feat = listing_jobs.feature_stage(spark, small_tables)
    plan = plan_of(category_counts(feat, ["brand", "model", "condition"]))
    assert plan.count("Scan parquet") == 1
    assert plan.count("HashAggregate") == 2
