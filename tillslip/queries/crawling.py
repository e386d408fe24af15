"""Queries for robots.txt compliance and crawl scheduling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.functions import urls
from tillslip.operators import robots
from tillslip.operators.pacing import DEFAULT_DELAY, schedule_requests
from tillslip.plans.crawl import plan_crawl
from tillslip.queries.common import create_temp_lake
from tillslip.sources.inputs import Inputs

AGENT = "shelfbot"


def robots_rules(spark: SparkSession, data_dir: str, agent: str = AGENT) -> DataFrame:
    """Return the ordered rules that apply to the user agent in each fetched robots.txt."""
    return robots.robots_rules(Inputs(spark, data_dir).robots_files, agent)


def robots_gate(spark: SparkSession, data_dir: str, agent: str = AGENT) -> DataFrame:
    """Return whether each requested URL is allowed by its host's robots.txt, with the reason."""
    inputs = Inputs(spark, data_dir)
    decisions = robots.apply_robots_rules(
        inputs.crawl_requests, inputs.robots_files, agent
    )
    return decisions.select("request_id", "host", "allowed", "reason")


def robots_decision_changes(
    spark: SparkSession, data_dir: str, agent: str = AGENT
) -> DataFrame:
    """Return the requested URLs that became blocked or allowed between runs."""
    inputs = Inputs(spark, data_dir)
    return robots.decision_changes(inputs.crawl_requests, inputs.robots_files, agent)


def crawl_schedule(
    spark: SparkSession, data_dir: str, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Return the earliest start time for each request that respects the per-host delay."""
    requests = (
        Inputs(spark, data_dir)
        .crawl_requests.withColumn("host", urls.extract_host(F.col("url")))
        .drop("url")
    )
    return schedule_requests(requests, delay).select(
        "request_id", "run_date", "host", "slot", "planned_at", "wait_seconds"
    )


def polite_crawl_plan(
    spark: SparkSession,
    data_dir: str,
    agent: str = AGENT,
    delay: timedelta = DEFAULT_DELAY,
) -> DataFrame:
    """Write and return each run's crawl plan, blocking disallowed requests and rate-limiting the rest per host."""
    inputs, lake = create_temp_lake(spark, data_dir)
    plan_crawl(lake, inputs.crawl_requests, inputs.robots_files, agent, delay)
    plan_df = lake.crawl_plan.read().unionByName(
        lake.blocked_urls.read(), allowMissingColumns=True
    )
    is_allowed = F.col("planned_at").isNotNull().alias("allowed")
    return plan_df.select(
        "request_id", "run_date", "host", is_allowed, "planned_at", "wait_seconds"
    )
