"""Physical-plan properties: no Python in the hot path, filters and projections pushed down."""

from __future__ import annotations

import pytest

from oracle import data_dir
from flightlake.plans import analyses, cleaning, profiling, reports
from flightlake.plans.schema import SOURCE_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

PLANS = [
    (cleaning, "clean_fields"), (cleaning, "raw_load_audit"), (reports, "event_map"),
    (reports, "critical_phases"), (reports, "top_makers"), (reports, "category_risk"),
    (reports, "top_purpose_events"), (profiling, "categorical_summary"), (profiling, "null_profile"),
    (profiling, "approx_distinct_profile"), (analyses, "countries_by_decade"),
    (analyses, "monthly_variability"), (analyses, "raw_correlation"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANS, ids=[n for _, n in PLANS])
def test_no_python_evaluation(spark, module, name):
    plan = _plan(getattr(module, f"run_{name}")(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_year_filter_reaches_the_scan(spark):
    plan = _plan(reports.run_modern_events(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,1982-01-01)" in plan


def test_raw_analysis_reads_one_column(spark):
    plan = _plan(analyses.run_raw_top_makes(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<make:string>" in plan


FACT_SIZED = [
    (reports, "event_map"), (reports, "modern_events"), (reports, "critical_phases"),
    (reports, "top_makers"), (reports, "weekday_profile"), (reports, "category_risk"),
    (reports, "top_purpose_events"), (cleaning, "raw_load_audit"), (cleaning, "clean_fields"),
]


@pytest.mark.parametrize("module,name", FACT_SIZED, ids=[n for _, n in FACT_SIZED])
def test_no_window_over_fact_sized_input(spark, module, name):
    plan = _plan(getattr(module, f"run_{name}")(spark, data_dir("sf0.001")))
    assert "Window" not in plan, plan


def test_first_record_is_a_partial_aggregation(spark):
    from flightlake.plans.cleaning import first_records
    from flightlake.sources import tables

    raw = tables.read_table(spark, data_dir("sf0.001"), "accident_extract")
    plan = _plan(first_records(cleaning.clean_fields(raw)))
    assert "Window" not in plan
    assert plan.count("Aggregate") >= 2, plan


def test_cleaning_strips_each_text_once(spark):
    raw = spark.createDataFrame([(1, *SOURCE_COLUMNS)], ["record_no", *SOURCE_COLUMNS])
    plan = cleaning.clean_fields(raw).select("make")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1


def test_each_date_layout_is_parsed_in_one_place(spark):
    """Rules repeated for every date column make the cleaning step too long for the JVM to compile."""
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = _plan(cleaning.run_clean_fields(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert [plan.count(f", {layout}, ") for layout in ("yyyy-M-d", "d-M-yyyy", "d/M/yyyy")] == [1, 1, 1]
