"""Plan crawl runs that respect robots.txt and per-host rate limits. This module makes no requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.operators.pacing import DEFAULT_DELAY, schedule_requests
from tillslip.operators.robots import apply_robots_rules
from tillslip.parallel import run_in_parallel
from tillslip.sources.lake import Lake
from tillslip.sources.scratch import materialize_with_metrics, scratch_scope


def plan_crawl(
    lake: Lake,
    requests: DataFrame,
    robots_files: DataFrame,
    agent: str,
    delay: timedelta = DEFAULT_DELAY,
) -> None:
    """Write the scheduled start time of each allowed request and the reason for each blocked request.

    Blocked requests do not use a schedule slot. Replanning a run overwrites its partitions.
    """
    with scratch_scope(lake.spark):
        decisions, metrics = materialize_with_metrics(
            apply_robots_rules(requests, robots_files, agent),
            runs=F.collect_set("run_date"),
        )
        is_allowed = F.col("allowed")
        run_dates = metrics["runs"]
        run_in_parallel(
            lake.spark,
            lambda: lake.crawl_plan.replace_partitions(
                schedule_requests(decisions.filter(is_allowed), delay), run_dates
            ),
            lambda: lake.blocked_urls.replace_partitions(
                decisions.filter(~is_allowed), run_dates
            ),
        )
