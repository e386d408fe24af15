"""Deterministic, bounded-size training samples that are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DRAW_RESOLUTION = 1 << 53


def uniform_draw(key: Column | str, seed: int = 0) -> Column:
    """Hash the key to a uniform value strictly between 0 and 1, so that task retries get the same result."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_DRAW_RESOLUTION - 1)) + 1
    ) / float(_DRAW_RESOLUTION)


def _compute_stratum_metric(df: DataFrame, stratum: Column, metric: Column) -> Column:
    """Eagerly aggregate ``metric`` per stratum and return a column that looks up the value for each row."""
    stratum_metrics = df.groupBy(stratum.alias("stratum")).agg(metric).collect()
    names = F.lit([name for name, _ in stratum_metrics]).cast("array<string>")
    values = F.lit([value for _, value in stratum_metrics]).cast("array<double>")
    return F.map_from_arrays(names, values)[stratum]


def bounded_sample(
    df: DataFrame, key: str, size: int, per: str | None = None
) -> DataFrame:
    """Sample the ``size`` rows with the lowest uniform draws, per stratum if ``per`` is given.

    Rows with the same key are sampled together and count once. ``per`` must be a low-cardinality, non-null
    column. Only about twice ``size`` draws are collected per stratum, and the rows are not shuffled.
    """
    stratum = F.col(per).cast("string") if per else F.lit("")
    draw = uniform_draw(key)
    candidates = df.filter(
        draw
        <= (2 * size + 50)
        / _compute_stratum_metric(df, stratum, F.approx_count_distinct(draw))
    )
    threshold = F.array_max(F.slice(F.sort_array(F.collect_set(draw)), 1, size))
    return df.filter(draw <= _compute_stratum_metric(candidates, stratum, threshold))
