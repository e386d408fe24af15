"""The gold layer: the staging view, four marts, and their data quality tests."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.operators import marts, quality
from tillslip.operators.marts import OFFER, PREMIUM, PRICE
from tillslip.parallel import run_in_parallel
from tillslip.plans.incremental import refresh_trend
from tillslip.schemas import DRIFT_KINDS
from tillslip.sources.lake import SOURCES, Lake
from tillslip.sources.table import Audit, Table

logger = logging.getLogger(__name__)

STAGING = "stg_product_price"
COMPARISON = "price_comparison"
TREND = "price_trend"
POSITION = "vendor_position"
DRIFT = "drift_summary"

# Each layer maps its models to their dependencies. Models in the same layer are built in parallel.
LAYERS = (
    {STAGING: (), DRIFT: ()},
    {COMPARISON: (STAGING,), TREND: (STAGING,)},
    {POSITION: (STAGING, COMPARISON)},
)


class ModelResult(NamedTuple):
    """Outcome of a model build: pass, fail or skipped. Counts are None for skipped models."""

    model: str
    status: str
    row_count: int | None = None
    failed_tests: int | None = None


def register_staging_view(silver: DataFrame) -> DataFrame:
    """Register the valid observations as a temporary view named after the staging model."""
    marts.stage_prices(silver).createOrReplaceTempView(STAGING)
    return silver.sparkSession.table(STAGING)


def sort_for_display(model: str, df: DataFrame) -> DataFrame:
    """Sort a mart for display. Marts are stored unsorted to avoid a global sort on every build."""
    sort_keys = {
        COMPARISON: ["product_name", PRICE],
        TREND: ["price_date", "vendor"],
        POSITION: [F.desc("times_as_cheapest"), f"avg_{PREMIUM}"],
        DRIFT: [F.desc("detected_at")],
    }
    return df.orderBy(*sort_keys[model])


def register_views(lake: Lake) -> None:
    """Register the lake's currently published sources and models as temporary views."""
    register_staging_view(lake.silver.read())
    for name in SOURCES:
        lake.source(name).read().createOrReplaceTempView(name)
    for model, table in _mart_tables(lake).items():
        sort_for_display(model, table.read()).createOrReplaceTempView(model)


def _mart_tables(lake: Lake) -> dict[str, Table]:
    return {
        COMPARISON: lake.price_comparison,
        TREND: lake.price_trend,
        POSITION: lake.vendor_position,
        DRIFT: lake.drift_summary,
    }


def _rebuild(table: Table, df: DataFrame, audit: Audit | None) -> DataFrame:
    table.replace(df, audit=audit)
    return table.read()


def build_comparison(
    lake: Lake, staged: DataFrame, audit: Audit | None = None
) -> DataFrame:
    """Rebuild the price comparison mart and return the published table."""
    return _rebuild(lake.price_comparison, marts.price_comparison(staged), audit)


def build_position(
    lake: Lake, comparison: DataFrame, audit: Audit | None = None
) -> DataFrame:
    """Rebuild the vendor position mart and return the published table."""
    return _rebuild(lake.vendor_position, marts.vendor_position(comparison), audit)


def build_drift_summary(
    lake: Lake, drift_log: DataFrame, audit: Audit | None = None
) -> DataFrame:
    """Rebuild the drift summary mart and return the published table."""
    return _rebuild(lake.drift_summary, marts.drift_summary(drift_log), audit)


def build_trend(
    lake: Lake,
    staged: DataFrame,
    audit: Audit | None = None,
    full: bool = True,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Refresh the daily price trend, fully or incrementally, and return the published table."""
    refresh_trend(lake, staged, full=full, audit=audit, accepted=accepted)
    return lake.price_trend.read()


def declared_tests(connectors: DataFrame) -> dict[str, list[quality.DataTest]]:
    """Return the data quality tests for each model."""
    known_vendor_test = quality.accepted_values("vendor", connectors.select("vendor"))
    return {
        STAGING: [
            *quality.not_null("product_name", "price_rand", PRICE),
            known_vendor_test,
        ],
        COMPARISON: [
            *quality.not_null(
                *OFFER, PRICE, "cheapest_price_rand", PREMIUM, "observed_at"
            ),
            known_vendor_test,
            quality.unique_pair(),
            quality.premium_non_negative(),
        ],
        TREND: [
            *quality.not_null("trend_key", "price_date", "vendor", "observation_count"),
            *quality.not_null(f"avg_{PRICE}", f"min_{PRICE}", f"max_{PRICE}"),
            known_vendor_test,
            quality.unique("trend_key"),
            quality.trend_consistent(),
        ],
        POSITION: [
            *quality.not_null(
                "vendor", "products_listed", "times_as_cheapest", "cheapest_win_share"
            ),
            *quality.not_null(
                f"avg_{PREMIUM}", f"max_{PREMIUM}", "products_discounted"
            ),
            known_vendor_test,
            quality.unique("vendor"),
            quality.is_fraction("cheapest_win_share"),
            quality.is_fraction("discounted_share"),
            quality.wins_bounded(),
        ],
        DRIFT: [
            *quality.not_null("vendor", "field", "kind", "detected_at"),
            known_vendor_test,
            quality.accepted_values("kind", DRIFT_KINDS),
            quality.drift_types_present(),
        ],
    }


def _model_builders(
    lake: Lake,
    silver: DataFrame,
    drift_log: DataFrame,
    full_refresh: bool,
    accepted: DataFrame,
) -> dict[str, Callable[[Audit | None], DataFrame]]:
    staged = register_staging_view(silver)
    return {
        STAGING: lambda audit: staged,
        DRIFT: partial(build_drift_summary, lake, drift_log),
        COMPARISON: partial(build_comparison, lake, staged),
        TREND: partial(build_trend, lake, staged, full=full_refresh, accepted=accepted),
        POSITION: lambda audit: build_position(
            lake, lake.price_comparison.read(), audit
        ),
    }


def run_models(
    lake: Lake, silver: DataFrame, drift_log: DataFrame, full_refresh: bool = False
) -> None:
    """Build and publish all models without running tests, including vendors rejected by an earlier build."""
    vendors = (
        lake.price_trend.read()
        .select("vendor")
        .union(lake.rejected_by_gold.read().select("vendor"))
        .distinct()
    )
    builders = _model_builders(lake, silver, drift_log, full_refresh, vendors)
    for layer in LAYERS:
        run_in_parallel(
            lake.spark, *(partial(builders[model], None) for model in layer)
        )


def check_models(lake: Lake, silver: DataFrame, connectors: DataFrame) -> DataFrame:
    """Test the published models and return one row per declared test. A failure does not stop other tests."""
    published_models = {
        model: table.read() for model, table in _mart_tables(lake).items()
    }
    published_models[STAGING] = marts.stage_prices(silver)
    reports = (
        quality.evaluate(published_models[model], tests).select(
            F.lit(model).alias("model"), "*"
        )
        for model, tests in declared_tests(connectors).items()
    )
    return reduce(DataFrame.unionByName, reports)


def _build_and_test(
    model: str, build: Callable[[Audit], DataFrame], tests: list[quality.DataTest]
) -> ModelResult:
    result = None

    def audit(df: DataFrame) -> None:
        nonlocal result
        row_count, failed_tests = quality.validate(df, tests)
        result = ModelResult(
            model, "fail" if failed_tests else "pass", row_count, len(failed_tests)
        )
        if failed_tests:
            raise quality.DataTestError(failed_tests)

    try:
        model_df = build(audit)
        if result is None:
            # Views and up-to-date incremental tables publish nothing, so test their current contents.
            audit(model_df)
    except quality.DataTestError as error:
        logger.warning("%s failed its tests: %s", model, error)
    return result


def build_gold(
    lake: Lake,
    silver: DataFrame,
    drift_log: DataFrame,
    connectors: DataFrame,
    full_refresh: bool = False,
) -> list[ModelResult]:
    """Build and test all models in dependency order.

    A mart is published only if its tests pass, and models downstream of a failure are skipped.
    Readers continue to see the last good version of any failed or skipped mart.
    """
    builders = _model_builders(lake, silver, drift_log, full_refresh, connectors)
    tests = declared_tests(connectors)
    results: dict[str, ModelResult] = {}

    def build_or_skip(model: str, dependencies: tuple[str, ...]) -> ModelResult:
        if any(results[dependency].status != "pass" for dependency in dependencies):
            return ModelResult(model, "skipped")
        return _build_and_test(model, builders[model], tests[model])

    for layer in LAYERS:
        results.update(
            zip(
                layer,
                run_in_parallel(
                    lake.spark,
                    *(partial(build_or_skip, *entry) for entry in layer.items()),
                ),
            )
        )
    return list(results.values())


def quarantine_invalid_rows(
    lake: Lake, silver: DataFrame, drift_log: DataFrame, connectors: DataFrame
) -> list[DataFrame]:
    """Write rows that would fail the tests to an audit table, and return the valid silver and drift log rows."""
    known_vendors = connectors.select("vendor", F.lit(True).alias("listed"))
    vendor_reason = F.when(F.col("listed").isNull(), "unknown_vendor")
    is_unknown_kind = ~F.col("kind").isin(*DRIFT_KINDS)
    is_missing_type = quality.drift_types_present().offends
    drift_reason = vendor_reason.when(is_unknown_kind, "unknown_kind").when(
        is_missing_type, "missing_type"
    )
    sources = {
        "product_price": silver.join(known_vendors, "vendor", "left")
        .withColumn("reason", vendor_reason)
        .drop("listed"),
        "schema_drift_log": drift_log.join(known_vendors, "vendor", "left")
        .withColumn("reason", drift_reason)
        .drop("listed"),
    }
    lake.rejected_by_gold.replace(quality.rejected_rows(sources))
    return [quality.accepted_rows(df) for df in sources.values()]
