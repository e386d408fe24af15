"""Exact similarity join over word sets, using prefix filtering to avoid an all-pairs comparison.

Words in every set are sorted by global frequency, rarest first. If two sets share at least ``overlap`` words,
then their first ``width`` shared words are among the first ``size - overlap + width`` words of each.
Each set emits every such word combination as a *signature*, and only sets that share a signature
are compared (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Signatures are as wide as
the combination limit allows. For names of typical length they cover the whole overlap, so
high-frequency words alone generate no candidate pairs.
"""

from fractions import Fraction
from math import ceil, comb, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize, materialize_with_metrics

DEFAULT_THRESHOLD = Fraction(3, 4)

_MIN_CHOICES = 64


def _choices_per_set(total_words: int) -> int:
    """Return the combination limit per set, which affects only performance and never which pairs are found.

    False-positive candidates grow quadratically, so larger inputs justify more and wider signatures.
    """
    return max(_MIN_CHOICES, isqrt(total_words) // 16)


def _signature_widths(threshold: Fraction, max_combinations: int) -> list[int]:
    """Return signature widths indexed by the size of a pair's larger set. The last entry, 1, covers all larger sizes."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie strictly between 0 and 1")
    widths = [0]
    while True:
        overlap = ceil(threshold * len(widths))
        slack = len(widths) - overlap
        if comb(slack + 2, 2) > max_combinations:
            return [*widths, 1]
        widths.append(
            max(
                width
                for width in range(1, overlap + 1)
                if comb(slack + width, width) <= max_combinations
            )
        )


def _multiply_by_fraction(number: Column, factor: Fraction, round_up: bool) -> Column:
    product = number * factor.numerator + (factor.denominator - 1 if round_up else 0)
    return F.call_function("div", product, F.lit(factor.denominator)).cast("int")


def _sort_words_by_frequency(word_sets: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-empty sets with their words sorted by ascending frequency, and the total word count."""
    occurrences = word_sets.select("id", F.explode("words").alias("word"))
    frequencies, metrics = materialize_with_metrics(
        occurrences.groupBy("word").count(), words=F.sum("count")
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    joined_df = lookup_join(occurrences, frequencies, ["word"], stored=True)
    return (
        joined_df.groupBy("id").agg(sorted_words.alias("words")),
        metrics["words"] or 0,
    )


def _prefix_combination_hashes(seed: Column, width: Column, slack: Column) -> Column:
    """Hash every combination of ``width`` words from the first ``width + slack`` words."""

    def build_state(digest: Column, to_take: Column, to_skip: Column) -> Column:
        return F.struct(
            digest.alias("digest"), to_take.alias("take"), to_skip.alias("skip")
        )

    def expand_states(states: Column, word: Column) -> Column:
        with_word = F.transform(
            states,
            lambda s: build_state(
                F.xxhash64(s["digest"], word), s["take"] - 1, s["skip"]
            ),
        )
        without_word = F.transform(
            states, lambda s: build_state(s["digest"], s["take"], s["skip"] - 1)
        )
        return F.filter(
            F.concat(with_word, without_word),
            lambda s: (s["take"] >= 0) & (s["skip"] >= 0),
        )

    initial_states = F.array(build_state(seed.cast("bigint"), width, slack))
    return F.aggregate(
        F.slice("words", 1, width + slack), initial_states, expand_states
    )["digest"]


def _signatures(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's signatures as the larger of a pair (``as_larger``), and as the smaller per candidate size."""
    sorted_sets, total_words = _sort_words_by_frequency(word_sets)
    widths = _signature_widths(threshold, _choices_per_set(total_words))
    size = F.size("words")
    max_size_class = len(widths) - 1

    def build_spec(
        as_larger: bool, size_class: Column, width: Column, overlap: Column
    ) -> Column:
        return F.struct(
            F.lit(as_larger).alias("as_larger"),
            size_class.alias("size_class"),
            width.alias("width"),
            (size - overlap).alias("slack"),
        )

    def build_pair_spec(
        as_larger: bool, larger_size: Column, overlap: Column
    ) -> Column:
        size_class = F.least(larger_size, F.lit(max_size_class))
        return build_spec(
            as_larger, size_class, F.get(F.lit(widths), size_class), overlap
        )

    def get_min_overlap(larger_size: Column) -> Column:
        return _multiply_by_fraction(
            larger_size + size, threshold / (1 + threshold), round_up=True
        )

    # Identical sets match in a dedicated size class, so short sets of equal size need no other comparison.
    exact_match_specs = [
        build_spec(as_larger, F.lit(0), size, size) for as_larger in (True, False)
    ]
    min_size = F.when(get_min_overlap(size) < size, size).otherwise(size + 1)
    max_size = _multiply_by_fraction(size, 1 / threshold, round_up=False)
    # In the last size class, the smallest candidate needs the most slack, so its signatures cover all larger sizes.
    candidate_sizes = F.sequence(
        min_size, F.greatest(min_size, F.least(max_size, F.lit(max_size_class)))
    )
    larger_sizes = F.filter(candidate_sizes, lambda other_size: other_size <= max_size)
    specs = F.concat(
        F.array(
            *exact_match_specs,
            build_pair_spec(
                True, size, _multiply_by_fraction(size, threshold, round_up=True)
            )
        ),
        F.transform(
            larger_sizes,
            lambda other_size: build_pair_spec(
                False, other_size, get_min_overlap(other_size)
            ),
        ),
    )
    exploded_df = sorted_sets.select("id", "words", F.inline(specs))
    signature = F.explode(
        _prefix_combination_hashes(F.col("size_class"), F.col("width"), F.col("slack"))
    ).alias("signature")
    return materialize(exploded_df.select("id", "words", "as_larger", signature))


def _intersection_size() -> Column:
    return F.size(F.array_intersect("words", "other_words"))


def _is_similar(threshold: Fraction) -> Column:
    combined_size = F.size("words") + F.size("other_words")
    return (
        _intersection_size() * (threshold.numerator + threshold.denominator)
        >= combined_size * threshold.numerator
    )


def _as_other_side(signatures: DataFrame) -> DataFrame:
    """Prepare the right side of the signature self-join by inverting ``as_larger`` and renaming ``id`` and ``words``."""
    opposite_side = (~F.col("as_larger")).alias("as_larger")
    return signatures.select(
        "signature",
        opposite_side,
        F.col("id").alias("other_id"),
        F.col("words").alias("other_words"),
    )


def similar_pairs(
    word_sets: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all ID pairs whose ``words`` have a Jaccard similarity of at least ``threshold``. ``id`` must be unique."""
    signatures = _signatures(word_sets, threshold)
    candidates = lookup_join(
        signatures.filter("as_larger"),
        _as_other_side(signatures),
        ["signature", "as_larger"],
        stored=True,
    )
    overlap = _intersection_size()
    pairs = candidates.filter(
        (F.col("id") != F.col("other_id")) & _is_similar(threshold)
    ).select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        overlap.alias("shared_words"),
        (overlap / (F.size("words") + F.size("other_words") - overlap)).alias(
            "similarity"
        ),
    )
    return pairs.distinct()


def spanning_links(
    word_sets: DataFrame, threshold: Fraction = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return edges (``id``, ``other_id``) that yield the same connected components as the full similarity graph.

    Sets that share a signature are compared with the smallest of them, the hub. Matching sets are
    connected through the hub, and only unmatched sets are compared with the others. A million variants
    of one name therefore produce a linear rather than quadratic number of edges.
    """
    signatures = _signatures(word_sets, threshold)
    smallest_set = F.min(
        F.struct(
            F.size("words"),
            F.col("id").alias("other_id"),
            F.col("words").alias("other_words"),
        )
    )
    hubs = signatures.groupBy("signature").agg(
        smallest_set.alias("hub"),
        ((F.min("id") < F.max("id")) & (F.min("as_larger") < F.max("as_larger"))).alias(
            "shared"
        ),
    )
    hubs = materialize(
        hubs.filter("shared").select("signature", "hub.other_id", "hub.other_words")
    )
    hub_candidates = lookup_join(signatures, hubs, ["signature"], stored=True)
    is_similar = _is_similar(threshold)
    unmatched_df = materialize(_as_other_side(hub_candidates.filter(~is_similar)))
    remaining_candidates = lookup_join(
        signatures, unmatched_df, ["signature", "as_larger"], stored=True
    )
    return (
        hub_candidates.unionByName(remaining_candidates)
        .filter(is_similar)
        .select("id", "other_id")
    )
