"""Parse raw text lines and payloads into records.

A record is a row whose ``fields`` column maps its payload's top-level field names, in source order,
to tagged values (see ``functions.strict_json``).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip import schemas
from tillslip.functions import strict_json, utc
from tillslip.functions.evaluation import with_materialized_column
from tillslip.functions.text import is_blank

PROBLEMS = ("bad_json", "no_payload")
BLANK = "blank"


def _parse_envelopes(lines: DataFrame) -> DataFrame:
    envelopes = strict_json.with_struct(
        lines, "envelope", F.col("line"), schemas.ENVELOPE
    )
    return strict_json.with_map(envelopes, "fields", F.col("envelope.raw_payload"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` to bronze lines; null unless the line is an envelope with a JSON object payload."""
    return _parse_envelopes(lines).drop("envelope")


def bronze_records(lines: DataFrame) -> DataFrame:
    """Return valid bronze records, replacing the raw ``line`` with parsed ``fields``."""
    return with_fields(lines).filter(F.col("fields").isNotNull()).drop("line")


def _parse_error_reason(text: Column) -> Column:
    return F.when(text.isNull() | strict_json.is_valid(text), "no_payload").otherwise(
        "bad_json"
    )


def parse_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Add ``fields``, ``scraped_at`` and ``problem`` to bronze lines. Drop blank lines, or flag them if ``keep_blank``.

    ``problem`` is null for a valid record, ``bad_json`` if the line is not a single JSON value, and
    ``no_payload`` otherwise. Vendor and day come from the directory path, not the envelope.
    """
    line = F.col("line")
    is_record = F.col("fields").isNotNull()
    scraped_at = utc.parse_iso(strict_json.string_value(F.col("envelope.scraped_at")))
    error_reason = F.when(is_blank(line), BLANK).otherwise(_parse_error_reason(line))
    result_columns = {
        "scraped_at": F.when(is_record, scraped_at),
        "problem": F.when(~is_record, error_reason),
    }
    return (
        _parse_envelopes(lines if keep_blank else lines.filter(~is_blank(line)))
        .withColumns(result_columns)
        .drop("envelope")
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``fields`` to every feed row; null unless the payload is a JSON object."""
    return strict_json.with_object(feed, "fields", F.col("payload"))


def unusable_payloads(feed: DataFrame) -> DataFrame:
    """Return feed rows whose payload is not a JSON object, with ``problem`` set as in ``parse_lines``."""
    payload = F.col("payload")
    checked_df = with_materialized_column(
        feed, "is_record", strict_json.is_object(payload)
    )
    return checked_df.filter(~F.col("is_record")).select(
        *feed.columns, _parse_error_reason(payload).alias("problem")
    )


def shape(fields: Column) -> Column:
    """Return the names and JSON types of a record's fields, in source order."""
    return F.zip_with(
        F.map_keys(fields),
        F.map_values(fields),
        lambda field, value: F.struct(
            field.alias("field"), strict_json.type_name(value).alias("value_type")
        ),
    )


def record_shapes(lines: DataFrame) -> DataFrame:
    """Return valid bronze records, replacing the raw ``line`` with its field names and types in ``shape``."""
    return (
        bronze_records(lines).withColumn("shape", shape(F.col("fields"))).drop("fields")
    )


def field_values(records: DataFrame) -> DataFrame:
    """Explode each record into one row per ``field``, with its tagged ``value`` and ``value_type``."""
    exploded_df = records.select("*", F.explode("fields").alias("field", "value")).drop(
        "fields"
    )
    return exploded_df.withColumn("value_type", strict_json.type_name(F.col("value")))


def may_contain_key(extras: Column, key: str) -> Column:
    """Return false only if ``extras`` cannot contain ``key``, as a prefilter to avoid JSON parsing."""
    return extras.contains(f'"{key}"') | extras.contains("\\")


def with_extras(df: DataFrame, *keys: str) -> DataFrame:
    """Replace the silver ``extras`` column with one column of tagged values per given top-level key."""
    parsed_df = strict_json.with_struct(
        df, "parsed", F.col("extras"), ", ".join(f"{key} string" for key in keys)
    )
    return parsed_df.withColumns({key: F.col("parsed")[key] for key in keys}).drop(
        "parsed", "extras"
    )


def count_attribute_values(silver: DataFrame, key: str) -> DataFrame:
    """Compute ``rows`` and ``first_id`` per product name and string value of ``key`` in extras (null if there is none).

    A product's extras repeat across days, so they are deduplicated before parsing.
    """
    extras = F.col("extras")
    candidate_extras = F.when(may_contain_key(extras, key), extras).alias("extras")
    by_extras = silver.dropna(subset="product_name").groupBy(
        "product_name", candidate_extras
    )
    parsed_df = with_extras(
        by_extras.agg(F.count("*").alias("rows"), F.min("id").alias("first_id")), key
    )
    by_value = parsed_df.groupBy(
        "product_name", strict_json.string_value(F.col(key)).alias(key)
    )
    return by_value.agg(
        F.sum("rows").alias("rows"), F.min("first_id").alias("first_id")
    )
