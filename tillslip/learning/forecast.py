"""Forecast each offer's price for the week after a cutoff.

Shelf prices change in steps, so carrying the last price forward is a strong baseline. It fails in
identifiable regimes, such as when the last price is an outlier or a promotion is about to end. The
model backtests a few rules on all earlier weeks and selects the best rule for each regime.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillslip.functions import utc
from tillslip.learning.labels import argmax_label
from tillslip.operators.audits import median_prices
from tillslip.operators.marts import OFFER, PRICE
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize

_DEFAULT_RULE = "last price"
_RECENT_OBSERVATIONS = 3
# A paid-to-shelf price ratio above this indicates a permanent member discount rather than a promotion.
_MAX_PROMOTION_PRICE_RATIO = 0.93
_LONG_PROMOTION_WEEKS = 4
# A rule must beat the last-price baseline by this many standard errors in the backtest to replace it.
_REQUIRED_MARGIN = 2


def _offer_week_window() -> WindowSpec:
    return Window.partitionBy(*OFFER).orderBy("week")


def _aggregate_weekly_prices(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the median price and latest observations per offer and week. Week 0 starts at the cutoff."""
    week = utc.floor_div(
        F.unix_micros("observed_at") - utc.to_micros(cutoff), 7 * utc.MICROS_PER_DAY
    )
    prices = staged.filter((F.col(PRICE) > 0) & (week <= 0)).withColumn("week", week)
    group_cols = [*OFFER, "week"]
    # Spark applies the window group limit in each task before the shuffle, so skewed offers shuffle few rows.
    recency = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("observed_at"), F.desc("id"))
    )
    shelf_price = F.when(F.col("price_rand") > 0, F.col("price_rand")).otherwise(
        F.col(PRICE)
    )
    observation = F.struct(
        "observed_at", "id", F.col(PRICE).alias("paid"), shelf_price.alias("shelf")
    )
    latest = (
        prices.withColumn("recency", recency)
        .filter(F.col("recency") <= _RECENT_OBSERVATIONS)
        .groupBy(*group_cols)
    )
    medians = median_prices(prices, *group_cols).drop("positive_prices")
    return latest.agg(F.collect_list(observation).alias("recent")).join(
        medians, group_cols
    )


def _recent_median(prices: Column) -> Column:
    """Return the median of ``prices`` (ordered newest first), or the latest price if there are too few."""
    median = F.when(
        F.size(prices) == _RECENT_OBSERVATIONS,
        F.sort_array(prices)[_RECENT_OBSERVATIONS // 2],
    )
    return F.coalesce(median, prices[0]).cast("double")


def _build_forecast_origins(weekly_prices: DataFrame) -> DataFrame:
    """Build point-in-time features for each historical week, with the offer's next observed week as the target."""
    observations = F.flatten(
        F.collect_list("recent").over(
            _offer_week_window().rowsBetween(1 - _RECENT_OBSERVATIONS, 0)
        )
    )
    with_targets = weekly_prices.select(
        *OFFER,
        "week",
        F.slice(F.sort_array(observations, asc=False), 1, _RECENT_OBSERVATIONS).alias(
            "recent"
        ),
        F.lead("week", default=0).over(_offer_week_window()).alias("target_week"),
        F.lead("median_price_rand")
        .over(_offer_week_window())
        .alias("actual_price_rand"),
    )
    paid_prices = F.col("recent.paid")
    shelf_prices = F.col("recent.shelf")
    paid_ratio = (paid_prices[0] / shelf_prices[0]).cast("double")
    last_regular_week = F.max(
        F.when(paid_ratio > _MAX_PROMOTION_PRICE_RATIO, F.col("week"))
    ).over(_offer_week_window())
    promotion_start = F.coalesce(
        last_regular_week + 1, F.min("week").over(_offer_week_window())
    )
    features = {
        "last_price_rand": paid_prices[0],
        "last_shelf": shelf_prices[0].cast("double"),
        "median_paid": _recent_median(paid_prices),
        "median_shelf": _recent_median(shelf_prices),
        "paid_share": paid_ratio,
        "regular_share": F.coalesce(
            F.max(F.when(paid_ratio <= 1, paid_ratio)).over(_offer_week_window()),
            F.lit(1.0),
        ),
        "promotion_week": F.least(
            F.col("target_week") - promotion_start + 1, F.lit(_LONG_PROMOTION_WEEKS)
        ),
    }
    return with_targets.filter(F.col("week") < 0).withColumns(features).drop("recent")


def _price_regime() -> Column:
    log_change = F.abs(F.log(F.col("last_price_rand") / F.col("median_paid")))
    paid_ratio = F.col("paid_share")
    movement = (
        F.when(log_change == 0, "steady")
        .when(log_change < 1, "moved")
        .otherwise("leapt")
    )
    promotion_status = (
        F.when(paid_ratio > 1, "above shelf price")
        .when(paid_ratio > _MAX_PROMOTION_PRICE_RATIO, "not promoted")
        .otherwise(F.concat(F.lit("promotion week "), "promotion_week"))
    )
    return F.concat_ws(", ", movement, promotion_status)


def _candidate_forecasts() -> Column:
    """Return a map column from rule name to forecast price."""
    rules = {
        _DEFAULT_RULE: F.col("last_price_rand").cast("double"),
        "recent median": F.col("median_paid"),
        "shelf price": F.col("last_shelf"),
        "regular price": F.col("last_shelf") * F.col("regular_share"),
        "median regular price": F.col("median_shelf") * F.col("regular_share"),
    }
    return F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))


def _select_best_rules(backtests: DataFrame) -> DataFrame:
    """Select the best ``rule`` for each regime in which a rule significantly beats the last-price baseline."""

    def abs_log_error(price_col: str) -> Column:
        return F.abs(
            F.log(F.col(price_col).cast("double") / F.col("actual_price_rand"))
        )

    gain = abs_log_error("last_price_rand") - abs_log_error("proposal")
    gain_lower_bound = F.avg(gain) - _REQUIRED_MARGIN * F.stddev(gain) / F.sqrt(
        F.count("*")
    )
    candidates = backtests.select(
        "*", F.explode(_candidate_forecasts()).alias("rule", "proposal")
    )
    scored = candidates.groupBy("situation", "rule").agg(
        F.round(gain_lower_bound, 9).alias("gain")
    )
    return (
        scored.filter(F.col("gain") > 0)
        .groupBy("situation")
        .agg(argmax_label("rule", F.col("gain")).alias("rule"))
    )


def forecast_prices(staged: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the last price, the forecast and the actual median price, if any, for each offer with history.

    Only positive prices are used. Observations at or after the cutoff never leak into a forecast.
    """
    origins = materialize(
        _build_forecast_origins(_aggregate_weekly_prices(staged, cutoff)).withColumn(
            "situation", _price_regime()
        )
    )
    is_historical = F.col("target_week") < 0
    model = materialize(_select_best_rules(origins.filter(is_historical)))
    with_rules = lookup_join(
        origins.filter(~is_historical), model, ["situation"], "left", stored=True
    )
    forecast = _candidate_forecasts()[F.coalesce("rule", F.lit(_DEFAULT_RULE))].alias(
        "forecast_rand"
    )
    return with_rules.select(
        "vendor", "product_name", "last_price_rand", "actual_price_rand", forecast
    )
