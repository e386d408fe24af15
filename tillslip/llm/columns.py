"""Column helpers for adding operator results to a DataFrame with an arbitrary schema."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.operators.skew import lookup_join


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``build_columns`` derives from each row's match.

    ``lookup_df`` must be materialized and have a unique ``key`` column. The match is a struct of its other
    columns, or null for unmatched rows. Hot keys are split to mitigate skew.
    """
    key_name = f"key_{uuid4().hex}"
    match_name = f"match_{uuid4().hex}"
    packed_df = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(match_name),
    )
    joined_df = lookup_join(
        df.withColumn(key_name, join_key), packed_df, [key_name], "left", stored=True
    )
    return joined_df.withColumns(build_columns(F.col(match_name))).drop(
        key_name, match_name
    )
