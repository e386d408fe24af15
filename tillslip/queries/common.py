"""Shared query helpers for creating a temporary lake and aggregating a job's output tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.sources.inputs import Inputs
from tillslip.sources.lake import Lake


def create_temp_lake(
    spark: SparkSession, data_dir: str, *seed_tables: str
) -> tuple[Inputs, Lake]:
    """Return an input reader and a temporary lake seeded with the named input tables."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.temporary(spark)
    for name in seed_tables:
        lake.adopt(name, inputs.path(name))
    return inputs, lake


def combine_aggregates(
    keys: Sequence[str], *sources: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Combine named aggregates from several tables into one row per key, filling missing values with zero."""
    aggregated_dfs = (
        df.groupBy(*keys).agg(*(expr.alias(name) for name, expr in metrics.items()))
        for df, metrics in sources
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregated_dfs
    )
    metric_columns = unioned_df.columns[len(keys) :]
    return unioned_df.groupBy(*keys).agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metric_columns)
    )
