"""Map each vendor's raw fields to the canonical price schema, preserving unmapped fields.

The field map is joined as one small row per vendor and all other transformations are row-level, so
harmonization needs no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions import money, strict_json, utc
from tillslip.functions.evaluation import with_materialized_column
from tillslip.operators.records import field_values, parse_lines, shape
from tillslip.schemas import (
    CANONICAL_COLUMNS,
    MAX_NAME_LENGTH,
    MAX_VENDOR_LENGTH,
    PRICE_COLUMNS,
)


def _with_mapping(records: DataFrame, field_map: DataFrame) -> DataFrame:
    """Add the vendor's ``mapping`` struct.

    It holds the raw fields for each silver column, the raw fields for canonical fields that have no
    silver column (``without_column``), and every mapped raw field (``all``).
    """
    target = F.col("canonical_field")
    sources = F.col("sources")
    targets = (
        field_map.repartition("vendor")
        .groupBy("vendor", target)
        .agg(F.collect_set("raw_field").alias("sources"))
    )
    mapping = F.struct(
        *(
            F.flatten(F.collect_list(F.when(target == name, sources))).alias(name)
            for name in CANONICAL_COLUMNS
        ),
        F.sort_array(
            F.collect_list(
                F.when(~target.isin(*CANONICAL_COLUMNS), F.struct(target, sources))
            )
        ).alias("without_column"),
        F.flatten(F.collect_list(sources)).alias("all"),
    )
    return records.join(
        targets.groupBy("vendor").agg(mapping.alias("mapping")), "vendor", "left"
    )


def _last_value(sources: Column) -> Column:
    """Return the value of the ``sources`` field that appears last in the payload, even if it is null."""
    last_present = F.try_element_at(
        F.array_intersect(F.map_keys("fields"), sources), F.lit(-1)
    )
    return F.try_element_at(
        "fields", F.when(F.size(sources) > 1, last_present).otherwise(F.get(sources, 0))
    )


def _is_unmapped_field(field: Column) -> Column:
    return ~F.array_contains("mapping.all", field).eqNullSafe(True)


def _extras_entries() -> Column:
    """Return the fields with no silver column as an array of ``key``, tagged ``value`` and ``folded`` structs.

    Unmapped fields pass through unchanged. A canonical field without a column is parsed as a number and
    appended with ``folded`` set, unless an unmapped field has the same name.
    """
    field_names = F.map_keys("fields")

    def make_entry(key: Column, value: Column, folded: bool) -> Column:
        return F.struct(
            key.alias("key"), value.alias("value"), F.lit(folded).alias("folded")
        )

    def belongs_in_extras(target: Column) -> Column:
        name = target["canonical_field"]
        return F.arrays_overlap(field_names, target["sources"]) & ~(
            F.array_contains(field_names, name) & _is_unmapped_field(name)
        )

    def to_numeric_entry(target: Column) -> Column:
        number = money.extract_price_literal(_last_value(target["sources"])).cast(
            "double"
        )
        return make_entry(
            target["canonical_field"], strict_json.tag_float(number), True
        )

    unmapped = F.filter(
        F.map_entries("fields"), lambda field: _is_unmapped_field(field["key"])
    )
    unmapped_entries = F.transform(
        unmapped, lambda field: make_entry(field["key"], field["value"], False)
    )
    return F.concat(
        unmapped_entries,
        F.transform(
            F.filter(
                F.coalesce("mapping.without_column", F.array()), belongs_in_extras
            ),
            to_numeric_entry,
        ),
    )


def _as_json_object(entries: Column) -> Column:
    members = F.transform(
        entries,
        lambda entry: F.concat(
            strict_json.quote(entry["key"]),
            F.lit(": "),
            strict_json.render(entry["value"]),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))


def harmonize(records: DataFrame, field_map: DataFrame) -> DataFrame:
    """Add ``product_name``, the three prices, ``extras`` (a JSON object of all other fields) and ``extra_keys``.

    No records are dropped. Non-string names and unparseable prices become null. If a vendor has no
    mapping, all of its fields go into ``extras``.
    """
    mapped = _with_mapping(records, field_map)
    raw = mapped.withColumns(
        {name: _last_value(F.col("mapping")[name]) for name in CANONICAL_COLUMNS}
    )
    literals = raw.withColumns(
        {name: money.extract_price_literal(F.col(name)) for name in PRICE_COLUMNS}
    )
    return (
        literals.withColumn("extras", _extras_entries())
        .withColumns(
            {
                "product_name": strict_json.string_value(F.col("product_name")),
                **{name: money.to_money(F.col(name)) for name in PRICE_COLUMNS},
                "extras": _as_json_object(F.col("extras")),
                "extra_keys": F.sort_array(F.col("extras.key")),
            }
        )
        .drop("mapping")
    )


def with_extra_keys(silver: DataFrame) -> DataFrame:
    """Add ``extra_keys``, the sorted keys of the ``extras`` JSON object."""
    parsed = strict_json.with_object(silver, "extra_keys", F.col("extras"))
    return parsed.withColumn("extra_keys", F.sort_array(F.map_keys("extra_keys")))


def oversize_reason() -> Column:
    """Return the rejection reason if a row exceeds silver's length limits, else null. Text is never truncated."""
    return F.when(F.length("product_name") > MAX_NAME_LENGTH, "name_too_long").when(
        F.length("vendor") > MAX_VENDOR_LENGTH, "vendor_too_long"
    )


def transform_lines(
    lines: DataFrame, field_map: DataFrame, keep_blank: bool = False
) -> DataFrame:
    """Harmonize each row from ``parse_lines`` and add its ``shape`` and event time.

    ``observed_at`` is the start of the logical date, never wall-clock time, so a replay keeps the original
    date. Rejected rows have a ``reason`` and retain their raw ``text``. ``shape`` is null only if the
    line could not be parsed as a record.
    """
    harmonized = harmonize(parse_lines(lines, keep_blank), field_map)
    return (
        harmonized.withColumn("reason", F.coalesce("problem", oversize_reason()))
        .withColumns(
            {
                "observed_at": utc.day_start("dt"),
                "shape": shape(F.col("fields")),
                "text": F.when(F.col("reason").isNotNull(), F.col("line")),
            }
        )
        .drop("line", "fields", "problem", "scraped_at")
    )


def price_readings(records: DataFrame, field_map: DataFrame) -> DataFrame:
    """Return one row per record and mapped price field, with the parsed ``price`` and the parse ``outcome``."""
    value, literal = F.col("value"), F.col("literal")
    price_fields = field_map.filter(F.col("canonical_field").isin(*PRICE_COLUMNS))
    raw = field_values(records).join(
        price_fields.withColumnRenamed("raw_field", "field"), ["vendor", "field"]
    )
    parsed = raw.withColumn("literal", money.extract_price_literal(value)).withColumn(
        "price", money.to_money(literal)
    )
    outcome = (
        F.when(value.isNull(), "null")
        .when(literal.isNull(), "unreadable")
        .when(F.col("price").isNull(), "too_wide")
        .otherwise("ok")
    )
    return parsed.select(
        *records.drop("fields").columns,
        "field",
        "canonical_field",
        F.col("value_type").alias("raw_type"),
        "price",
        outcome.alias("outcome"),
    )


def extras_fields(records: DataFrame, field_map: DataFrame) -> DataFrame:
    """Explode extras into one row per record and key, with the value's type and its text or numeric value."""
    passthrough_cols = records.drop("fields").columns
    value = F.col("value")
    entries = _with_mapping(records, field_map).select(
        *passthrough_cols, F.inline(_extras_entries())
    )
    return entries.select(
        *passthrough_cols,
        F.col("key").alias("extra_key"),
        "folded",
        strict_json.type_name(value).alias("value_type"),
        F.when(strict_json.is_boolean(value), value)
        .otherwise(strict_json.string_value(value))
        .alias("text_value"),
        strict_json.number_value(value).alias("number_value"),
    )


def extend_field_map(field_map: DataFrame, additions: Mapping[str, str]) -> DataFrame:
    """Add raw field mappings for every vendor in the field map, without overriding existing ones."""
    entries = F.map_from_arrays(F.lit(list(additions)), F.lit(list(additions.values())))
    vendors = field_map.select("vendor").distinct()
    candidates = vendors.select(
        "vendor", F.explode(entries).alias("raw_field", "canonical_field")
    )
    return field_map.unionByName(
        candidates.join(field_map, ["vendor", "raw_field"], "left_anti")
    )


def most_common_mappings(field_map: DataFrame) -> DataFrame:
    """Map each ``raw_field`` to its most common ``canonical_field`` across vendors, breaking ties by name."""
    counts = (
        field_map.groupBy("raw_field", "canonical_field").count().groupBy("raw_field")
    )
    return counts.agg(
        F.min(F.struct(-F.col("count"), "canonical_field"))["canonical_field"].alias(
            "canonical_field"
        )
    )


def recover_from_extras(silver: DataFrame, shared_map: DataFrame) -> DataFrame:
    """Fill null names and prices from ``extras`` and return only the updated rows. Other values are unchanged."""
    has_nulls = F.greatest(*map(F.isnull, CANONICAL_COLUMNS))
    incomplete = silver.filter(has_nulls).select(
        F.struct("*").alias("row"), F.lit("").alias("vendor")
    )
    records = strict_json.with_object(incomplete, "fields", F.col("row.extras"))
    mapped = harmonize(records, shared_map.withColumn("vendor", F.lit("")))
    validated = mapped.withColumn(
        "product_name", F.when(oversize_reason().isNull(), F.col("product_name"))
    )
    filled = F.col("row")
    for name in CANONICAL_COLUMNS:
        filled = filled.withField(name, F.coalesce(F.col("row")[name], name))
    return (
        with_materialized_column(validated, "filled", filled)
        .filter(F.col("filled") != F.col("row"))
        .select("filled.*")
    )
