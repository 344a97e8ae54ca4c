"""Physical plans: filters reach the scan, projections are pruned, no Python runs per row."""

from gridmix.plans import dashboard, feed, generation


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_slice_filter_is_pushed_into_the_scan(spark, data_root):
    text = plan_text(dashboard.slice_filter(spark, f"{data_root}/sf0.01"))
    assert "In(source, [" in text and "GreaterThanOrEqual(period,2016-01-01)" in text and "LessThan(period,2024-01-01)" in text


def test_reports_read_only_needed_columns(spark, data_root):
    text = plan_text(generation.renewable_mix(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<period:date,source:string,mwmed:double>" in text


def test_no_python_in_any_job_plan(spark, data_root):
    root = f"{data_root}/sf0.01"
    jobs = [generation.annual_by_source, generation.monthly_yoy, dashboard.dashboard_request_batch,
            feed.feed_dedup_latest, feed.top_plants_by_generation, dashboard.slice_summary]
    for job in jobs:
        text = plan_text(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_dedup_aggregates_partially_before_the_shuffle(spark, data_root):
    text = plan_text(feed.feed_dedup_latest(spark, f"{data_root}/sf0.01"))
    assert "partial_max" in text


def test_requests_broadcast_the_profile_not_the_requests(spark, data_root):
    df = dashboard.dashboard_request_batch(spark, f"{data_root}/sf0.01")
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    broadcast_side = text.split("BroadcastExchange", 1)[1].split("FileScan", 1)[0]
    assert "Generate" not in broadcast_side


def test_dashboard_refresh_scans_the_monthly_table_once(spark, data_root):
    df = dashboard.dashboard_refresh(spark, f"{data_root}/sf0.01")
    text = plan_text(df)
    assert "monthly_generation.parquet" not in text
