"""Physical plans stay JVM-side, push filters to the scan and partition their windows."""

import re

import pytest

from marketpanel.plans import analysis, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [
    quality.build_metrics, analysis.volatility_profile, analysis.market_dominance, analysis.top_movers,
    analysis.price_index, analysis.return_correlation, analysis.trend_signal, analysis.weekly_trends,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_and_partitioned_windows(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", _optimized(df)):
        assert spec.strip(), "a window without partition keys runs in one task"


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(quality.dedupe_prices(spark, f"{data_dir}/sf0.001"))
    assert "partial_max_by" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = analysis.volume_series(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "raw_prices" in line and "ReadSchema" in line]
    assert scan and "landed_at" not in scan[0].split("ReadSchema")[1] and "market_cap" not in scan[0].split("ReadSchema")[1]


def test_latest_day_filter_is_pushed_below_the_dedup(spark, data_dir):
    opt = _optimized(analysis.top_market_cap(spark, f"{data_dir}/sf0.001"))
    # the equality on the latest day sits under the aggregate, next to the scan
    agg_at = opt.find("Aggregate [crypto_id")
    assert agg_at >= 0 and "scalar-subquery" in opt[agg_at:]


def test_metric_windows_share_one_exchange(spark, data_dir):
    from marketpanel.operators.cleaning import price_table
    from marketpanel.operators.metrics import build_metrics
    from marketpanel.sources.landed import read_landed

    raw = read_landed(spark, f"{data_dir}/sf0.001", "raw_prices")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build_metrics(price_table(raw)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    by_asset = [line for line in plan.splitlines() if "Exchange hashpartitioning(crypto_id" in line]
    # one shuffle for the deduplication (asset, day) and one for all the windows (asset)
    assert len(by_asset) == 2
    assert sum("hashpartitioning(crypto_id#" in line and ", date#" not in line for line in by_asset) == 1
