"""Plan shape of the flagship summary: built-in expressions only, filters at the scan, rows
joined to per-file tables without a shuffle (at this size), and a partial aggregate before the
single exchange of the summary."""

from ledgerloom.plans import feed, parse_jobs, profile_jobs, report_jobs
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.sinks.work import written


def test_flagship_plan(spark, data_root):
    df = parse_jobs.daily_product_agg(spark, f"{data_root}/sf0.001")
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "SortMergeJoin" not in text
    assert "partial_sum" in text
    assert "Window" not in text  # it would bring all groups of a file into one task
    assert "Exchange hashpartitioning(file_id#" in text
    full = df._jdf.queryExecution().toString()
    assert "GreaterThan(line_no,1)" in full or "line_no > 1" in full


def test_validation_has_no_python(spark, data_root):
    df = parse_jobs.batch_validation_report(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "PythonUDF" not in df._jdf.queryExecution().executedPlan().toString()


def test_long_number_rules_are_not_generated_for_every_row(spark, data_root):
    """They stand in a lambda function, as the JVM doesn't compile very long generated code."""
    plan = FeedPlan.from_tables(spark, f"{data_root}/sf0.001").coerced._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract(lambda" in plan and "regexp_extract(_s_" not in plan and "regexp_replace(_s_" not in plan


def test_loads_store_little_and_check_files_once(spark, data_root):
    plan = FeedPlan.from_tables(spark, f"{data_root}/sf0.001", parse_once=True)
    assert plan.marked.filter("line is not null and not dropped").isEmpty()
    assert plan.marked.filter("line is null and dropped").isEmpty()
    assert "Aggregate" not in plan.failed_files._jdf.queryExecution().optimizedPlan().toString()


def test_zone_summary_parses_each_line_once(spark, data_root):
    plan = report_jobs.zone_daily_summary(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" AS _fields#") == 1


def test_column_profile_finds_headers_once(spark, data_root, monkeypatch):
    names = []
    monkeypatch.setattr(feed, "written", lambda df, name: names.append(name) or written(df, name))
    profile_jobs.column_profile(spark, f"{data_root}/sf0.001")
    assert names == ["headers"]
