"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_materialized_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters can read without recomputing it.

    Predicate pushdown inlines a regular derived column's expression into the filter. Using a
    generator prevents this, because the optimizer never pushes down filters on its output.
    """
    return df.select("*", F.explode(F.array(expr)).alias(col_name))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda value: func(value))[0]
