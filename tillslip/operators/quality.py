"""Data quality tests. Each takes any DataFrame and returns its violations; an empty result means it passes.

``evaluate`` counts failures for multiple tests at once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions import utc
from tillslip.operators.marts import OFFER, PREMIUM, PRICE


@dataclass(frozen=True)
class RowTest:
    """Fails for each row where ``offends`` is true. Rows where it is null pass."""

    name: str
    column_name: str
    offends: Column

    def offenders(self, df: DataFrame) -> DataFrame:
        return df.filter(self.offends)


@dataclass(frozen=True)
class UniqueTest:
    """Fails for each duplicate key. Keys containing a null are ignored."""

    name: str
    column_name: str
    key: Sequence[str]

    def offenders(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        non_null_df = df.filter(
            reduce(and_, (F.col(column).isNotNull() for column in self.key))
        )
        return (
            non_null_df.groupBy(*self.key)
            .agg(F.count("*").alias("row_count"), *aggregates)
            .filter(F.col("row_count") > 1)
        )


@dataclass(frozen=True)
class AcceptedValuesTest:
    """Fails for each distinct value not in the accepted list or single-column DataFrame. Nulls pass."""

    column_name: str
    accepted: Sequence[str] | DataFrame
    name: str = "accepted_values"

    @property
    def unaccepted(self) -> Column:
        value = F.col(self.column_name)
        accepted = (
            self.accepted
            if isinstance(self.accepted, DataFrame)
            else list(self.accepted)
        )
        return F.when(value.isin(accepted), None).otherwise(value)

    def offenders(self, df: DataFrame) -> DataFrame:
        non_null_df = df.select(F.col(self.column_name).alias("value")).filter(
            F.col("value").isNotNull()
        )
        value_counts = non_null_df.groupBy("value").agg(F.count("*").alias("n_records"))
        if isinstance(self.accepted, DataFrame):
            return value_counts.join(self.accepted.toDF("value"), "value", "left_anti")
        return value_counts.filter(~F.col("value").isin(*self.accepted))


DataTest = RowTest | UniqueTest | AcceptedValuesTest


def not_null(*columns: str) -> list[RowTest]:
    """Build a not-null test for each column."""
    return [RowTest("not_null", column, F.col(column).isNull()) for column in columns]


def unique(*key: str) -> UniqueTest:
    """Test that the given columns form a unique key."""
    return UniqueTest("unique", ", ".join(key), key)


def accepted_values(
    column: str, accepted: Sequence[str] | DataFrame
) -> AcceptedValuesTest:
    """Test that the column contains only accepted values."""
    return AcceptedValuesTest(column, accepted)


def is_fraction(column: str) -> RowTest:
    """Test that the column is between 0 and 1, inclusive."""
    return RowTest("is_fraction", column, ~F.col(column).between(0, 1))


def unique_pair() -> UniqueTest:
    """Test that a price comparison has one row per product and vendor."""
    return UniqueTest("unique_pair", "", OFFER)


def premium_non_negative() -> RowTest:
    """Test that the premium over the cheapest price is non-negative."""
    return RowTest("premium_non_negative", "", F.col(PREMIUM) < 0)


def trend_consistent() -> RowTest:
    """Test that each trend row has at least one observation and an average price between its min and max."""
    in_range = F.col(f"avg_{PRICE}").between(
        F.col(f"min_{PRICE}"), F.col(f"max_{PRICE}")
    )
    return RowTest("consistent", "", (F.col("observation_count") < 1) | ~in_range)


def wins_bounded() -> RowTest:
    """Test that no vendor is cheapest for more products than it lists."""
    return RowTest(
        "wins_bounded", "", F.col("times_as_cheapest") > F.col("products_listed")
    )


def drift_types_present() -> RowTest:
    """Test that type changes have both ``old_type`` and ``new_type``, and new fields have ``new_type``."""
    kind = F.col("kind")
    missing_old_type = F.col("old_type").isNull()
    missing_new_type = F.col("new_type").isNull()
    missing_type = ((kind == "type_change") & (missing_old_type | missing_new_type)) | (
        (kind == "new_field") & missing_new_type
    )
    return RowTest("types_present", "", missing_type)


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, with the null column's name in ``column_name``."""
    tests = not_null(*columns)
    null_columns = F.array_compact(
        F.array(*(F.when(test.offends, test.column_name) for test in tests))
    )
    incomplete_df = df.filter(reduce(or_, (test.offends for test in tests)))
    return incomplete_df.withColumn("column_name", F.explode(null_columns))


def _count_failures(
    df: DataFrame, failure_counts: Sequence[tuple[DataTest, Column]]
) -> DataFrame:
    results = (
        F.struct(
            F.lit(test.name).alias("test"),
            F.lit(test.column_name).alias("column_name"),
            count.alias("failures"),
        )
        for test, count in failure_counts
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _evaluate_single_pass(
    df: DataFrame, tests: Sequence[RowTest | AcceptedValuesTest]
) -> DataFrame:
    """Count row test failures grouped by the accepted-values columns, then validate the grouping values."""
    row_tests = {
        f"test_{index}": test
        for index, test in enumerate(tests)
        if isinstance(test, RowTest)
    }
    value_tests = {
        f"test_{index}": test
        for index, test in enumerate(tests)
        if isinstance(test, AcceptedValuesTest)
    }
    grouped = df.groupBy(*sorted({test.column_name for test in value_tests.values()}))
    counts = grouped.agg(
        F.count("*"),
        *(F.count_if(test.offends).alias(name) for name, test in row_tests.items()),
    )
    checked_df = counts.withColumns(
        {name: test.unaccepted for name, test in value_tests.items()}
    )
    row_failures = [
        (test, F.coalesce(F.sum(name), F.lit(0))) for name, test in row_tests.items()
    ]
    value_failures = [
        (test, F.count_distinct(name)) for name, test in value_tests.items()
    ]
    return _count_failures(checked_df, row_failures + value_failures)


def evaluate(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its ``failures`` and ``status``. Only uniqueness tests need separate passes."""
    unique_tests = [test for test in tests if isinstance(test, UniqueTest)]
    reports = [
        _count_failures(test.offenders(df), [(test, F.count("*"))])
        for test in unique_tests
    ]
    if single_pass_tests := [
        test for test in tests if not isinstance(test, UniqueTest)
    ]:
        reports.append(_evaluate_single_pass(df, single_pass_tests))
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, reports).withColumn("status", status)


class DataTestError(Exception):
    """Raised when required data quality tests fail."""

    def __init__(self, failures: Sequence[str]):
        super().__init__("; ".join(failures))


class ValidationResult(NamedTuple):
    row_count: int
    failed: list[str]


def validate(df: DataFrame, tests: Sequence[DataTest]) -> ValidationResult:
    """Return the row count and a message for each failed test, both from the same evaluation."""
    row_count_test = RowTest("row_count", "", F.lit(True))
    counts = {
        (row.test, row.column_name): row.failures
        for row in evaluate(df, [row_count_test, *tests]).collect()
    }
    row_count = counts.pop((row_count_test.name, row_count_test.column_name))
    failure_messages = [
        f"{test}({column}): {failures} failures"
        for (test, column), failures in counts.items()
        if failures
    ]
    return ValidationResult(row_count, failure_messages)


def assert_tests_pass(df: DataFrame, tests: Sequence[DataTest]) -> None:
    """Raise ``DataTestError`` unless all tests pass."""
    if failure_messages := validate(df, tests).failed:
        raise DataTestError(failure_messages)


def accepted_rows(df: DataFrame) -> DataFrame:
    """Return rows with no rejection ``reason``."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def rejected_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union each source's rows with a rejection ``reason`` into a common schema, keeping the original row as JSON."""

    def select_rejected(name: str, df: DataFrame) -> DataFrame:
        row_json = F.to_json(
            F.struct(*df.drop("reason").columns), utc.ISO_OPTIONS
        ).alias("row_json")
        return df.dropna(subset="reason").select(
            F.lit(name).alias("source"), "id", "vendor", "reason", row_json
        )

    return reduce(
        DataFrame.unionByName,
        (select_rejected(name, df) for name, df in sources.items()),
    )
