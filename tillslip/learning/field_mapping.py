"""Suggest the canonical field for each raw field, to onboard new vendors and track field renames.

A single pass over bronze extracts features from each field's name and values for a Naive Bayes
classifier. Because the model consists only of counts, a vendor's own counts can be subtracted, so
every suggestion is based only on the other vendors' mappings (leave-one-vendor-out).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import money, strict_json
from tillslip.learning.labels import argmax_label
from tillslip.operators.profiling import profile_fields, rename_candidates
from tillslip.operators.records import shape
from tillslip.operators.skew import lookup_join, salted_join
from tillslip.sources.scratch import materialize

EXTRAS = "extras"

_FIELD_KEY = ["vendor", "field"]
_NAME_TOKEN_PATTERN = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"
# Every field has this feature, so its counts are the class sizes.
_PRIOR_FEATURE = ""
# Probability of a feature never seen with a class. It is constant so that it does not favour small classes.
_SMOOTHING = 0.01
# Numbers of this magnitude or greater are treated as identifiers, such as barcodes, rather than amounts.
_MAX_AMOUNT = 1e8


def _profile_fields(records: DataFrame) -> DataFrame:
    """Compute each field's count, mean position in the record, and ``shares`` of values matching each predicate."""
    numbers = F.transform(
        F.map_values("fields"),
        lambda value: money.extract_price_literal(value).cast("double"),
    )
    amounts = F.transform(
        numbers, lambda number: F.when(F.abs(number) < _MAX_AMOUNT, number)
    )
    parsed = records.select("vendor", "fields", amounts.alias("amounts"))
    values = parsed.select(
        "vendor", "amounts", F.posexplode("fields").alias("place", "field", "value")
    )

    value = F.col("value")
    amount = F.get("amounts", "place")
    predicates = {
        "an amount": amount.isNotNull(),
        "with cents": amount % 1 != 0,
        "a whole number": strict_json.type_name(value) == "int",
        "a phrase": strict_json.is_string(value)
        & (F.regexp_count(value, F.lit(" ")) > 1),
        "below another amount": amount < F.array_max("amounts"),
        "above another amount": amount > F.array_min("amounts"),
    }
    shares = F.array(
        *(F.count_if(predicate) / F.count("*") for predicate in predicates.values())
    )
    return values.groupBy(*_FIELD_KEY).agg(
        F.count("*").alias("occurrences"),
        F.avg("place").alias("place"),
        F.map_from_arrays(F.lit(list(predicates)), shares).alias("shares"),
    )


def _extract_features(records: DataFrame) -> DataFrame:
    """Extract each field's categorical features into ``traits``, e.g. "part price" or "mostly below another amount"."""

    def bucketize(feature: Column, share: Column) -> Column:
        return F.concat(
            F.when(share < 0.05, "never ")
            .when(share < 0.6, "sometimes ")
            .otherwise("mostly "),
            feature,
        )

    name_tokens = F.regexp_extract_all("field", F.lit(_NAME_TOKEN_PATTERN), 0)
    features = F.concat(
        F.transform(
            name_tokens, lambda token: F.concat(F.lit("part "), F.lower(token))
        ),
        F.map_values(F.transform_values("shares", bucketize)),
        F.array(
            F.lit(_PRIOR_FEATURE),
            F.concat(F.lit("name "), "field"),
            F.concat(F.lit("place "), F.least(F.round("place"), F.lit(3))),
            bucketize(
                F.lit("present"), (F.col("occurrences") - 1) / F.col("commonest")
            ),
        ),
    )
    profiles = materialize(_profile_fields(records))
    max_counts = profiles.groupBy("vendor").agg(F.max("occurrences").alias("commonest"))
    return salted_join(profiles, max_counts, ["vendor"]).select(
        *_FIELD_KEY, F.array_distinct(features).alias("traits")
    )


def _with_label(
    fields: DataFrame, field_map: DataFrame, renames: DataFrame
) -> DataFrame:
    """Label each field with its mapped target, or else the target of the fields it was renamed from, if unique.

    Remaining fields are labelled as extras, or left unlabelled if their vendor has no mappings.
    """
    mapped_vendors = field_map.select(
        "vendor", F.lit(EXTRAS).alias("unmapped")
    ).distinct()
    unique_target = F.when(
        F.min("old_canonical") == F.max("old_canonical"), F.min("old_canonical")
    )
    inherited = renames.groupBy("vendor", F.col("new_field").alias("field")).agg(
        unique_target.alias("inherited")
    )
    targets = field_map.withColumnRenamed("raw_field", "field")
    with_targets = fields.join(targets, _FIELD_KEY, "left").join(
        inherited, _FIELD_KEY, "left"
    )
    label = F.coalesce("canonical_field", "inherited", "unmapped").alias("label")
    return with_targets.join(mapped_vendors, "vendor", "left").select(
        *fields.columns, label
    )


def _score_targets(fields: DataFrame, targets: list[str]) -> DataFrame:
    """Compute each field's log-likelihood per target from other vendors' fields; null if none has that target."""
    features = fields.select(*_FIELD_KEY, "label", F.explode("traits").alias("trait"))

    def with_counts(df: DataFrame, counts_col: str, *group_cols: str) -> DataFrame:
        counts = features.dropna(subset="label").groupBy(*group_cols, "label").count()
        counts_by_label = F.map_from_entries(
            F.collect_list(F.struct("label", "count"))
        ).alias(counts_col)
        return lookup_join(
            df,
            materialize(counts.groupBy(*group_cols).agg(counts_by_label)),
            group_cols,
            "left",
        )

    def get_target_count(counts_col: str) -> Column:
        return F.coalesce(F.try_element_at(counts_col, F.col("target")), F.lit(0))

    feature_counts = with_counts(
        with_counts(features, "everyone", "trait"), "own", "vendor", "trait"
    )
    candidates = feature_counts.repartition(*_FIELD_KEY).withColumn(
        "target", F.explode(F.lit(targets))
    )
    other_vendor_count = get_target_count("everyone") - get_target_count("own")
    class_size = F.col("size")
    target_counts = candidates.groupBy(*_FIELD_KEY, "label", "target").agg(
        F.collect_list(other_vendor_count).alias("counts"),
        F.max(other_vendor_count).alias("size"),
    )
    log_likelihood = F.aggregate(
        "counts",
        F.log(class_size),
        lambda acc, n: acc + F.log(n / class_size + _SMOOTHING),
    )
    return target_counts.withColumn(
        "score", F.when(class_size > 0, F.round(log_likelihood, 9))
    )


def suggest_mapping(records: DataFrame, field_map: DataFrame) -> DataFrame:
    """Return each raw field with its current ``label``, its ``predicted`` label and the model's ``confidence``."""
    targets = sorted(
        {EXTRAS, *field_map.agg(F.collect_set("canonical_field")).first()[0]}
    )
    renames = rename_candidates(
        profile_fields(records.withColumn("shape", shape(F.col("fields")))), field_map
    )
    scored = _score_targets(
        materialize(_with_label(_extract_features(records), field_map, renames)),
        targets,
    )
    relative_likelihood = F.exp(
        F.col("score") - F.max("score").over(Window.partitionBy(*_FIELD_KEY))
    )
    by_field = scored.withColumn("odds", relative_likelihood).groupBy(
        *_FIELD_KEY, "label"
    )
    return by_field.agg(
        F.coalesce(argmax_label("target", F.col("score")), F.lit(EXTRAS)).alias(
            "predicted"
        ),
        F.coalesce(1 / F.sum("odds"), F.lit(0.0)).alias("confidence"),
    )
