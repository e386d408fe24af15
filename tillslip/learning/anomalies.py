"""Flag deliveries that are missing, corrupt, or deviate from a vendor's baseline volume, field mix or price level.

Each vendor's baseline is the median of its daily metrics, and dispersion is their median absolute
deviation (MAD), so both are robust to outliers. Scores are robust z-scores whose denominator also
includes the sampling variance, to allow for noise in small deliveries.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import utc
from tillslip.operators.harmonize import transform_lines
from tillslip.operators.marts import OFFER, is_usable
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize

THRESHOLD = 4.0

_DELIVERY_KEY = ["vendor", "dt"]
# Scale factor from MAD to standard deviation for normally distributed data.
_MAD_TO_STDDEV = 1.4826


class _Metric(NamedTuple):
    """A delivery metric with its minimum standard deviation and its sampling variance."""

    value: Column
    least_spread: float
    sampling_variance: Column
    may_be_low: bool = False


def _field_distribution_distance(df: DataFrame) -> DataFrame:
    """Compute the total variation distance between each delivery's (field, type) distribution and its vendor's."""
    field_counts = (
        df.select(*_DELIVERY_KEY, F.inline("shape"))
        .groupBy(*_DELIVERY_KEY, "field", "value_type")
        .count()
    )
    vendor_field_count = F.sum("count").over(
        Window.partitionBy("vendor", "field", "value_type")
    )
    counts = materialize(field_counts.withColumn("on_all_days", vendor_field_count))

    daily_totals = counts.groupBy(*_DELIVERY_KEY).agg(F.sum("count").alias("day_total"))
    totals = daily_totals.withColumn(
        "vendor_total", F.sum("day_total").over(Window.partitionBy("vendor"))
    )
    overlap = F.least(
        F.col("count") / F.col("day_total"),
        F.col("on_all_days") / F.col("vendor_total"),
    )
    distance = F.round(1 - F.sum(overlap), 9).alias("field_mix_distance")
    return counts.join(totals, _DELIVERY_KEY).groupBy(*_DELIVERY_KEY).agg(distance)


def _compute_delivery_metrics(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute each delivery's line counts by outcome and its median ratio of shelf price to baseline price.

    An offer's baseline is its historical median price, or its median in these deliveries if it has no history.
    """
    price = F.when(F.col("price_rand") > 0, F.col("price_rand").cast("double"))
    is_historical = F.col("dt").isNull()
    all_prices = df.select(*OFFER, "price_rand", "dt").union(
        staged.select(*OFFER, "price_rand", F.lit(None))
    )
    baseline = F.coalesce(
        *(
            F.percentile_approx(prices, 0.5, 100)
            for prices in (F.when(is_historical, price), price)
        )
    )
    baselines = materialize(all_prices.groupBy(*OFFER).agg(baseline.alias("usual")))
    ratio = price / F.col("usual")
    deliveries = lookup_join(df, baselines, OFFER, "left", stored=True).groupBy(
        *_DELIVERY_KEY
    )
    return deliveries.agg(
        F.count("*").alias("lines"),
        F.count("shape").alias("records"),
        F.count_if(is_usable()).alias("usable"),
        F.count(ratio).alias("compared"),
        F.percentile_approx(ratio, 0.5).alias("price_level"),
    )


def _fill_missing_days(deliveries: DataFrame, staged: DataFrame) -> DataFrame:
    """Add zero-count rows for missing days, from a vendor's first delivery to the latest of any vendor.

    Days already covered by the price history are not added.
    """
    spans = deliveries.groupBy("vendor").agg(F.min("dt").alias("first_day"))
    spans = spans.withColumn("last_day", deliveries.agg(F.max("dt")).scalar())
    date_spine = spans.select(
        "vendor", F.explode(F.sequence("first_day", "last_day")).alias("dt")
    )
    history_days = staged.select(
        "vendor", utc.day("observed_at").alias("dt")
    ).distinct()
    expected_days = date_spine.join(history_days, _DELIVERY_KEY, "left_anti")
    return deliveries.join(expected_days, _DELIVERY_KEY, "full").fillna(
        0, ["lines", "records", "usable"]
    )


def _rate_metric(name: str, errors: Column, total_col: str) -> _Metric:
    """Build an error-rate metric with binomial sampling variance."""
    rate = F.least(F.greatest(F.col(f"usual_{name}"), F.lit(0.04)), F.lit(0.5))
    return _Metric(
        F.try_divide(errors, total_col),
        0.02,
        F.try_divide(rate * (1 - rate), total_col),
        may_be_low=True,
    )


def detect_feed_anomalies(
    lines: DataFrame,
    field_map: DataFrame,
    staged: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return metrics, scores and anomaly ``reasons`` for each vendor and day in its active date range.

    A score is null if the day has no data for that metric, and the ``status`` of such a day is never ``ok``.
    It is ``anomaly`` if the vendor usually delivers lines or usable rows, or had usable rows the day before.
    Otherwise it is ``idle`` without lines and ``unpriced`` with them, e.g. while a renamed field is unmapped.
    """
    df = materialize(
        transform_lines(lines, field_map).select(
            *_DELIVERY_KEY, "product_name", "price_rand", "shape"
        )
    )
    deliveries = materialize(
        _compute_delivery_metrics(df, staged).join(
            _field_distribution_distance(df), _DELIVERY_KEY, "left"
        )
    )
    line_count, record_count, usable_count = map(F.col, ["lines", "records", "usable"])
    mix_distance = F.when(
        record_count > 0, F.coalesce("field_mix_distance", F.lit(1.0))
    )
    metrics = {
        "volume": _Metric(F.log(line_count), 0.1, 1 / F.exp("usual_volume")),
        "corrupt": _rate_metric("corrupt", line_count - record_count, "lines"),
        "unusable": _rate_metric("unusable", record_count - usable_count, "records"),
        "field_mix": _Metric(
            mix_distance,
            0.015,
            F.try_divide(F.lit(0.01), record_count),
            may_be_low=True,
        ),
        "price": _Metric(
            F.log("price_level"), 0.02, F.try_divide(F.lit(0.01), "compared")
        ),
    }
    by_vendor = Window.partitionBy("vendor")

    def z_score(name: str, metric: _Metric) -> Column:
        deviation = metric.value - F.col(f"usual_{name}")
        robust_stddev = _MAD_TO_STDDEV * F.median(F.abs(deviation)).over(by_vendor)
        clipped_deviation = F.when(
            F.lit(metric.may_be_low) & (deviation < 0), 0.0
        ).otherwise(deviation)
        return clipped_deviation / F.sqrt(
            robust_stddev**2 + metric.least_spread**2 + metric.sampling_variance
        )

    baselines = {
        f"usual_{name}": F.median(metric.value).over(by_vendor)
        for name, metric in metrics.items()
    }
    with_baselines = _fill_missing_days(deliveries, staged).withColumns(baselines)
    scored = with_baselines.withColumns(
        {f"{name}_score": z_score(name, metric) for name, metric in metrics.items()}
    )
    expected_usable = F.greatest(
        F.median(usable_count).over(by_vendor),
        F.lag(usable_count).over(by_vendor.orderBy("dt")),
    )
    checks = {
        "no_delivery": (line_count == 0) & (F.median(line_count).over(by_vendor) > 0),
        "nothing_usable": (line_count > 0)
        & (usable_count == 0)
        & (expected_usable > 0),
        **{name: F.abs(f"{name}_score") > threshold for name in metrics},
    }
    reasons = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    is_anomaly = F.size("reasons") > 0
    status = (
        F.when(is_anomaly, "anomaly")
        .when(line_count == 0, "idle")
        .when(F.isnull("price_score"), "unpriced")
    )
    return scored.withColumn("reasons", reasons).select(
        *_DELIVERY_KEY,
        line_count,
        record_count,
        F.exp("usual_volume").alias("usual_lines"),
        *(
            metrics[name].value.alias(f"{name}_share")
            for name in ("corrupt", "unusable")
        ),
        mix_distance.alias("field_mix_distance"),
        "price_level",
        *(f"{name}_score" for name in metrics),
        is_anomaly.alias("is_anomaly"),
        "reasons",
        status.otherwise("ok").alias("status"),
    )
