"""Physical-plan properties the design relies on."""

from __future__ import annotations

import datetime as dt

from tests.test_panel import generate
from tidemark.plans import jobs, panel as panel_plans, strategy
from tidemark.plans.build import ingest_feeds
from tidemark.plans.panel import plan_panel
from tidemark.schemas import EXCHANGE_INFO_SCHEMA


def executed(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_panel_has_one_exchange_after_the_feed_table_and_no_python(spark):
    archives, *_, symbols = generate(10)
    uni = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    feeds = ingest_feeds(archives.frame(spark))
    plan = executed(plan_panel(feeds, uni).panel)
    assert plan.count("REPARTITION_BY_NUM") == 1 and "REPARTITION_BY_COL" not in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInArrow" not in plan


def test_ingest_runs_python_only_to_decompress(spark):
    archives, *_ = generate(11)
    plan = executed(ingest_feeds(archives.frame(spark), keep=False))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranks_partition_by_hour_and_equity_is_not_one_task_per_row(spark):
    archives, *_, symbols = generate(12)
    uni = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    panel = plan_panel(ingest_feeds(archives.frame(spark)), uni).panel
    plan = executed(strategy.long_short_returns(panel))
    assert "hashpartitioning(timestamp" in plan
    # The only single-partition exchange carries the per-day block totals.
    assert plan.count("SinglePartition") == 1


def test_panel_tasks_follow_the_grid_and_are_not_merged(spark, monkeypatch):
    archives, *_, symbols = generate(13)
    uni = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    feeds = ingest_feeds(archives.frame(spark))
    rows = plan_panel(feeds, uni).panel.count()
    monkeypatch.setattr(panel_plans, "TASK_ROWS", 20)
    assert plan_panel(feeds, uni).panel.rdd.getNumPartitions() == -(-rows // 20)


def test_scorecard_reads_a_stored_panel(spark, scratch):
    archives, *_, symbols = generate(14)
    archives.frame(spark).write.parquet(f"{scratch}/archives.parquet")
    spark.createDataFrame([(i, s) for i, s in enumerate(symbols)], "line_id long, line string").write.parquet(
        f"{scratch}/universe_lines.parquet")
    spark.createDataFrame([], EXCHANGE_INFO_SCHEMA).write.parquet(f"{scratch}/exchange_info.parquet")
    plan = executed(jobs.symbol_quality_scorecard(spark, scratch))
    assert plan.count("Window ") <= 1  # the search for gaps; building the panel takes several
