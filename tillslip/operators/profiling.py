"""Profile raw vendor payloads: fields, types, shapes, nested paths and how they change over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import strict_json
from tillslip.functions.text import replace
from tillslip.operators.drift import BY_LOGICAL_DAY
from tillslip.operators.marts import is_usable
from tillslip.operators.ordering import with_row_number
from tillslip.operators.records import field_values
from tillslip.sources.scratch import materialize

_FIELD_KEYS = ["vendor", "field"]


def profile_fields(shapes: DataFrame) -> DataFrame:
    """Count ``records`` per vendor, day, field and type. Rows with a null field hold the vendor's daily total.

    This is the only bronze scan the reports below need. The result is materialized because they
    read it more than once.
    """
    total_marker = F.array(F.lit(None))
    exploded = shapes.select(
        "vendor", "dt", F.explode(F.concat("shape", total_marker)).alias("typed")
    )
    groups = exploded.groupBy("vendor", "dt", "typed.field", "typed.value_type")
    return materialize(groups.agg(F.count("*").alias("records")))


def _daily_record_counts(profile: DataFrame) -> DataFrame:
    return profile.filter(F.col("field").isNull()).select(
        "vendor", "dt", F.col("records").alias("day_records")
    )


def _fields(profile: DataFrame) -> DataFrame:
    return profile.filter(F.col("field").isNotNull())


def _with_canonical_field(fields: DataFrame, field_map: DataFrame) -> DataFrame:
    return fields.join(
        field_map.withColumnRenamed("raw_field", "field"), _FIELD_KEYS, "left"
    )


def field_types(profile: DataFrame) -> DataFrame:
    """Summarize each vendor's raw schema: the frequency and first and last date of each field and type."""
    totals = (
        _daily_record_counts(profile)
        .groupBy("vendor")
        .agg(F.sum("day_records").alias("vendor_records"))
    )
    by_type = _fields(profile).groupBy(*_FIELD_KEYS, "value_type")
    type_stats = by_type.agg(
        F.sum("records").alias("records"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    share = (F.col("records") / F.col("vendor_records")).alias("share")
    return type_stats.join(totals, "vendor").select(
        *_FIELD_KEYS, "value_type", "records", share, "first_dt", "last_dt"
    )


def rename_candidates(profile: DataFrame, field_map: DataFrame) -> DataFrame:
    """Find likely renames: a common field is last seen one day and another first appears in the vendor's next delivery.

    Drift detection reports such a rename only as a new field. A field is common on a given day if at
    least half of that day's records contain it.
    """
    days = _daily_record_counts(profile).withColumn(
        "next_dt", F.lead("dt").over(Window.partitionBy("vendor").orderBy("dt"))
    )
    field_window = Window.partitionBy(*_FIELD_KEYS)
    daily_counts = (
        _fields(profile)
        .groupBy(*_FIELD_KEYS, "dt")
        .agg(F.sum("records").alias("records"))
    )
    with_bounds = daily_counts.withColumns(
        {
            "first_dt": F.min("dt").over(field_window),
            "last_dt": F.max("dt").over(field_window),
        }
    )
    is_common = 2 * F.col("records") >= F.col("day_records")
    common_fields = _with_canonical_field(
        with_bounds.join(days, ["vendor", "dt"]).filter(is_common), field_map
    )

    def get_boundary_fields(
        boundary_col: str, rename_date_col: str, prefix: str
    ) -> DataFrame:
        fields = common_fields.filter(F.col("dt") == F.col(boundary_col)).select(
            "vendor", rename_date_col, "field", "canonical_field"
        )
        return fields.toDF(
            "vendor", "renamed_on", f"{prefix}_field", f"{prefix}_canonical"
        )

    renames = get_boundary_fields("last_dt", "next_dt", "old").join(
        get_boundary_fields("first_dt", "dt", "new"), ["vendor", "renamed_on"]
    )
    needs_mapping = (
        F.col("old_canonical").isNotNull() & F.col("new_canonical").isNull()
    ).alias("needs_mapping")
    return renames.select(
        "vendor",
        "old_field",
        "new_field",
        "renamed_on",
        "old_canonical",
        "new_canonical",
        needs_mapping,
    )


def vanished_fields(
    profile: DataFrame, registry: DataFrame, field_map: DataFrame, recent_days: int = 3
) -> DataFrame:
    """Return registered fields missing from all of a vendor's recent deliveries. Drift detection never reports these."""
    newest_first = Window.partitionBy("vendor").orderBy(F.desc("dt"))
    days = _daily_record_counts(profile).select(
        "vendor",
        F.col("dt").alias("last_seen_dt"),
        (F.row_number().over(newest_first) <= recent_days).alias("is_recent"),
        (F.sum("day_records").over(newest_first) - F.col("day_records")).alias(
            "later_records"
        ),
    )
    totals = (
        _daily_record_counts(profile)
        .groupBy("vendor")
        .agg(F.sum("day_records").alias("vendor_records"))
    )
    last_seen = (
        _fields(profile).groupBy(*_FIELD_KEYS).agg(F.max("dt").alias("last_seen_dt"))
    )
    registered = registry.join(totals, "vendor").join(
        last_seen.join(days, ["vendor", "last_seen_dt"]), _FIELD_KEYS, "left"
    )
    missing = _with_canonical_field(
        registered.filter(~F.col("is_recent").eqNullSafe(True)), field_map
    )
    records_since = F.coalesce("later_records", "vendor_records").alias("records_since")
    return missing.select(
        *_FIELD_KEYS, "last_seen_dt", records_since, "canonical_field"
    )


def payload_shapes(shapes: DataFrame) -> DataFrame:
    """Return each vendor's distinct payload schemas, versioned in order of first appearance."""
    sorted_fields = F.sort_array("shape")
    typed_names = F.transform(
        sorted_fields,
        lambda entry: F.concat_ws(":", entry["field"], entry["value_type"]),
    )
    # Pre-aggregate by file: the aggregates are all numeric, so Spark can compute them without sorting.
    file_stats = shapes.groupBy(
        "vendor", F.array_join(typed_names, ",").alias("shape"), "dt", "file_name"
    ).agg(F.count("*").alias("records"), F.min("line_no").alias("line_no"))
    versions = file_stats.groupBy("vendor", "shape").agg(
        F.sum("records").alias("records"),
        F.min(F.struct(*BY_LOGICAL_DAY)).alias("first"),
        F.max("dt").alias("last_dt"),
    )
    numbered = with_row_number(
        materialize(versions), ["vendor"], ["first"], "version_no"
    )
    return numbered.select(
        "vendor",
        "shape",
        "version_no",
        "records",
        F.col("first.dt").alias("first_dt"),
        "last_dt",
    )


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _member_nodes(path: Column, members: Column) -> Column:
    def to_child_node(member: Column) -> Column:
        escaped_key = replace(member["key"], {"~": "~0", "/": "~1"})
        return _node(F.concat(path, F.lit("/"), escaped_key), member["value"])

    return F.transform(F.map_entries(members), to_child_node)


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    element_nodes = F.transform(
        strict_json.elements(value),
        lambda element: _node(F.concat(path, F.lit("/*")), element),
    )
    return F.coalesce(
        element_nodes, _member_nodes(path, strict_json.parse_object(value))
    )


def _typed_paths(fields: Column) -> Column:
    """Return the type and path of every value in a record, as strings like ``int/stock/units``.

    The record is traversed breadth-first. The number of opening brackets is an upper bound on its depth.
    """

    def visit_level(nodes: Column, visited_labels: Column) -> Column:
        labels = F.transform(
            nodes,
            lambda node: F.concat(strict_json.type_name(node["value"]), node["path"]),
        )
        nested_nodes = F.filter(
            nodes, lambda node: strict_json.is_nested(node["value"])
        )
        next_level = F.flatten(F.transform(nested_nodes, _child_nodes))
        return F.struct(
            F.concat(visited_labels, labels).alias("found"), next_level.alias("level")
        )

    nested_json = F.array_join(
        F.filter(F.map_values(fields), strict_json.is_nested), ""
    )
    levels = F.sequence(F.lit(0), F.regexp_count(nested_json, F.lit(r"[\[{]")))
    initial_state = F.struct(
        F.array().cast("array<string>").alias("found"),
        _member_nodes(F.lit(""), fields).alias("level"),
    )
    return F.aggregate(
        levels,
        initial_state,
        lambda acc, _: F.when(
            F.size(acc["level"]) > 0, visit_level(acc["level"], acc["found"])
        ).otherwise(acc),
        lambda acc: acc["found"],
    )


def nested_field_paths(records: DataFrame) -> DataFrame:
    """Count every path and type in each vendor's payloads, at any depth, in a single pass.

    Paths are JSON pointers, with ``*`` standing for any array element.
    """
    record_paths = records.select(
        "vendor", F.sort_array(_typed_paths(F.col("fields"))).alias("labels")
    )
    flagged_labels = F.transform(
        "labels",
        lambda label, index: F.struct(
            label.alias("label"),
            (~label.eqNullSafe(F.get("labels", index - 1))).alias("first_in_record"),
        ),
    )
    path_counts = (
        record_paths.select("vendor", F.inline(flagged_labels))
        .groupBy("vendor", "label")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("first_in_record").alias("records"),
        )
    )
    return path_counts.select(
        "vendor",
        F.substr("label", F.instr("label", "/")).alias("path"),
        F.substring_index("label", "/", 1).alias("value_type"),
        F.regexp_count("label", F.lit("/")).alias("depth"),
        "occurrences",
        "records",
    )


def unmapped_fields(silver: DataFrame) -> DataFrame:
    """Summarize the keys in silver's ``extras`` and how often their rows lack a name or a price.

    A product's extras repeat from day to day, so the JSON strings are deduplicated before parsing.
    """
    distinct_extras = silver.groupBy("vendor", "extras").agg(
        F.count("*").alias("rows"),
        F.count_if(~is_usable()).alias("unusable"),
        F.max("observed_at").alias("last"),
    )
    values = field_values(
        strict_json.with_object(distinct_extras, "fields", F.col("extras"))
    )
    key_stats = values.groupBy("vendor", F.col("field").alias("extra_key")).agg(
        F.sum("rows").alias("rows_with_key"),
        F.sum("unusable").alias("unusable_rows"),
        F.sort_array(F.collect_set("value_type")).alias("value_types"),
        F.max("last").alias("last_observed_at"),
    )
    share = (F.col("rows_with_key") / F.col("count")).alias("share")
    return key_stats.join(silver.groupBy("vendor").count(), "vendor").select(
        "vendor",
        "extra_key",
        "rows_with_key",
        share,
        "unusable_rows",
        "value_types",
        "last_observed_at",
    )
