"""Predict missing barcodes by fuzzy matching product names against names with known barcodes.

Two names are match candidates if they are equal after deleting at most one word from each. The
training data gives, for each word, the probability that the barcode stays the same when the word is
``omitted`` or ``swapped`` for another. For example, "promo" can be dropped, but a brand or pack size
cannot. Each name gets the barcode of the candidate that scores highest under these probabilities.

There is no pairwise comparison: training names that share a deletion key are first aggregated to one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions.text import SPACE, words
from tillslip.learning.labels import argmax_label
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize

_UNSEEN_ODDS = 0.5
# Low enough to match when an unseen word is omitted, but not when one unseen word is swapped for another.
MIN_CONFIDENCE = 0.4

_SPACE_BEFORE_UNIT_PATTERN = rf"(?i)(?<=[0-9]){SPACE}+(?=(?:g|kg|ml|l|pk)\b)"


def _generate_deletion_keys(names: DataFrame) -> DataFrame:
    """Generate a join ``key`` for each full name and for each variant with one word ``dropped``.

    ``spelling`` hashes the full set of words, and ``key`` hashes the words that remain.
    """
    tokenized = names.withColumn(
        "words", words(F.regexp_replace("product_name", _SPACE_BEFORE_UNIT_PATTERN, ""))
    )
    name_hash = F.aggregate(
        "words",
        F.lit(0).cast("bigint"),
        lambda acc, word: acc.bitwiseXOR(F.xxhash64(word)),
    )
    word_count = F.size("words")
    no_deletion = F.array(F.lit(None).cast("string"))
    deletions = F.when(word_count > 1, F.concat("words", no_deletion)).when(
        word_count == 1, no_deletion
    )
    variants = tokenized.withColumn("spelling", name_hash).withColumn(
        "dropped", F.explode(deletions)
    )
    dropped_hash = F.when(
        F.col("dropped").isNotNull(), F.xxhash64("dropped")
    ).otherwise(0)
    return variants.withColumn("key", F.col("spelling").bitwiseXOR(dropped_hash)).drop(
        "words"
    )


def _count_label_agreement(train: DataFrame) -> DataFrame:
    """Count the full names and deletion variants that share each training key, in total and with the same label."""
    keys = materialize(_generate_deletion_keys(train).drop("product_name").distinct())
    is_full_name = F.col("dropped").isNull()

    def count_variants(prefix: str, *group_cols: str) -> DataFrame:
        counts = [
            F.count_if(is_full_name).alias(f"{prefix}_whole"),
            F.count_if(~is_full_name).alias(f"{prefix}_short"),
        ]
        return materialize(keys.groupBy(*group_cols).agg(*counts))

    with_label_counts = lookup_join(
        keys, count_variants("agreeing", "key", "label"), ["key", "label"], stored=True
    )
    return materialize(
        lookup_join(with_label_counts, count_variants("all", "key"), ["key"])
    )


def _word_odds(agreement: DataFrame) -> DataFrame:
    """Estimate the probability that a name keeps its label when the ``dropped`` word is ``omitted`` or ``swapped``."""

    def smoothed_mean(rate: Column) -> Column:
        return (F.coalesce(F.sum(rate), F.lit(0)) + _UNSEEN_ODDS) / (F.count(rate) + 1)

    by_word = agreement.dropna(subset="dropped").groupBy("dropped")
    return by_word.agg(
        smoothed_mean(F.try_divide("agreeing_whole", "all_whole")).alias("omitted"),
        smoothed_mean(
            F.try_divide(F.col("agreeing_short") - 1, F.col("all_short") - 1)
        ).alias("swapped"),
    )


def _candidate(confidence: Column, label: Column) -> Column:
    return F.struct(F.round(confidence, 9).alias("confidence"), label.alias("label"))


def _best_candidates_per_key(agreement: DataFrame, word_probs: DataFrame) -> DataFrame:
    """Select the most likely label for each key and match type: full name, word omission and word swap."""
    is_full_name = F.col("dropped").isNull()
    label = F.col("label")
    full_share = F.try_divide("agreeing_whole", "all_whole")
    variant_share = F.try_divide("agreeing_short", "all_short")
    by_key = lookup_join(
        agreement, word_probs, ["dropped"], "left", stored=True
    ).groupBy("key")
    return by_key.agg(
        F.max(F.when(is_full_name, _candidate(full_share, label))).alias("as_whole"),
        F.max(
            F.when(~is_full_name, _candidate(variant_share * F.col("omitted"), label))
        ).alias("by_omission"),
        F.max(
            F.when(~is_full_name, _candidate(variant_share * F.col("swapped"), label))
        ).alias("by_swap"),
    )


def match_names(
    train: DataFrame, names: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add the ``predicted`` label of the best-matching training name to distinct names; null if none matches."""
    agreement = _count_label_agreement(train)
    word_probs = materialize(_word_odds(agreement))
    matched_keys = lookup_join(
        _generate_deletion_keys(names.select("product_name")),
        materialize(_best_candidates_per_key(agreement, word_probs)),
        ["key"],
    )

    def penalize(match_col: str, prob_col: str) -> Column:
        return _candidate(
            F.col(match_col)["confidence"] * F.coalesce(prob_col, F.lit(_UNSEEN_ODDS)),
            F.col(match_col)["label"],
        )

    full_name_candidates = F.array("as_whole", "by_omission")
    variant_candidates = F.array(
        penalize("as_whole", "omitted"), penalize("by_swap", "swapped")
    )
    candidates = lookup_join(matched_keys, word_probs, ["dropped"], "left").select(
        "product_name",
        F.inline(
            F.when(F.col("dropped").isNull(), full_name_candidates).otherwise(
                variant_candidates
            )
        ),
    )
    matches = candidates.filter(F.col("confidence") >= min_confidence).groupBy(
        "product_name"
    )
    return names.join(
        matches.agg(argmax_label("label", F.col("confidence")).alias("predicted")),
        "product_name",
        "left",
    )
