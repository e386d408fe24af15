"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remaining budget, its
documents are sorted by an exponential key scaled by quality and selected while their cumulative size fits.

To avoid sorting a whole source in one task, sizes are first aggregated into narrow key ranges. A prefix
sum finds the range where the budget runs out, and only that range is sorted by document. Both windows
hold roughly the square root of the row count. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from math import inf, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.llm.columns import null_to_empty, with_lookup_columns
from tillslip.llm.sampling import uniform_draw
from tillslip.operators.ordering import with_row_number
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize, materialize_with_metrics

_QUALITY_RANGE = (1e-30, 1e30)


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def heuristic_quality_weight(text: str = "text") -> Column:
    """Return a model-free quality weight: 1 for plain prose, 0.5 if one byte in 20 is markup or noise."""
    noise_count = F.regexp_count(null_to_empty(text), F.lit(r"[!#$%&*<>{|}]"))
    return 1 / (1 + 20 * noise_count / F.greatest(F.octet_length(text), F.lit(1)))


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = documents.select(F.col(source).alias("source")).distinct()
    keyed_sources = materialize(
        sources.withColumns({"list": F.lit(0), "unnamed": F.isnull("source")})
    )
    ranked_sources = with_row_number(
        keyed_sources, ["list"], ["unnamed", "source"], "place"
    )
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def _source_key(source: str) -> Column:
    """Build a null-safe join key that treats null as its own source."""
    return null_to_empty(F.concat(F.lit("="), F.col(source).cast("string")))


def _log_sampling_key(id_column: str, quality: Column, seed: int) -> Column:
    """Return the log of the exponential sampling key. Its density never exceeds 1/e, regardless of quality."""
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    weight = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_quality), min_quality),
        max_quality,
    )
    return F.log(-F.log(uniform_draw(id_column, seed)) / weight)


def _with_targets(
    sources: DataFrame, total_budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``total_budget`` by weight, redistributing the excess until no source exceeds its cap."""
    cap = F.when(
        F.col("source_size") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        aggregations = F.sum(F.when(is_capped, cap)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*aggregations).first()
        next_scale = (
            (total_budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        scale = next_scale


def _find_budget_boundary(df: DataFrame, order_column: str) -> DataFrame:
    """Return the row where each source's cumulative size exceeds ``budget``, with the budget left before it."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_column)
    ) - F.col("size")
    remaining = df.withColumn("budget", F.col("budget") - preceding_size)
    return remaining.filter((F.col("budget") >= 0) & (F.col("budget") < F.col("size")))


def _compute_cutoffs(draws: DataFrame, documents: int, budgets: DataFrame) -> DataFrame:
    """Return each source's cutoff key ``cut``, and whether including that document gets closer to the budget."""
    bucketed = draws.withColumn(
        "range_no", F.floor(F.col("draw") * max(1.0, sqrt(documents) / 8))
    )
    range_sizes = bucketed.groupBy("key", "range_no").agg(F.sum("size").alias("size"))
    boundary_ranges = materialize(
        _find_budget_boundary(range_sizes.join(budgets, "key"), "range_no").drop("size")
    )
    candidates = lookup_join(
        bucketed, boundary_ranges, ["key", "range_no"], stored=True
    )
    cutoff = _find_budget_boundary(
        candidates.groupBy("key", "budget", "draw").agg(F.sum("size").alias("size")),
        "draw",
    )
    return cutoff.select(
        "key",
        F.col("draw").alias("cut"),
        (2 * F.col("budget") > F.col("size")).alias("takes_cut"),
    )


def with_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    volume: float = 1.0,
    max_epochs: float = inf,
    seed: int = 0,
    source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    A budget of ``volume`` times the total size is allocated by ``weights`` (source, weight), with each
    source capped at ``max_epochs`` times its own size. Each source ends within half a document of its target.

    Null is treated as its own source, and sources without a positive weight contribute nothing. A null
    size counts as 0. Documents without a positive quality are sampled last. Rows with the same id and
    quality, including null ids, are selected or skipped together. Results are deterministic. Empty input
    returns an empty DataFrame. Existing columns with the same names are overwritten.
    """
    key = _source_key(source)
    draw = _log_sampling_key(id_column, quality, seed)
    size = F.greatest(size.cast("long"), F.lit(0))
    projected = documents.select(
        key.alias("key"), draw.alias("draw"), size.alias("size")
    )
    draws, metrics = materialize_with_metrics(projected, size=F.sum("size"))
    weights_df = weights.groupBy(_source_key("source").alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        draws.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights_df, "key", "left")
    )
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        )
    )

    targets = _with_targets(sources, volume * (metrics["size"] or 0), max_epochs)
    targets = targets.withColumn(
        "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    )
    budgets = targets.select(
        "key",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
    )
    plan = materialize(
        targets.join(
            _compute_cutoffs(draws, metrics["rows"], budgets.filter("budget > 0")),
            "key",
            "left",
        )
    )

    def build_output_columns(row: Column) -> dict[str, Column]:
        # The quality expression may scan the full text, so reference the draw only once and evaluate it
        # only for sources with a cutoff.
        selected = F.struct(
            draw.alias("cut"), F.lit(True).alias("takes_cut")
        ) <= F.struct(row["cut"], row["takes_cut"])
        copies = row["epochs"] + F.when(row["cut"].isNotNull() & selected, 1).otherwise(
            0
        )
        return {
            "source_size": row["source_size"],
            "target": row["target"],
            "copies": copies,
        }

    return with_lookup_columns(documents, key, plan, build_output_columns)


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode the output of ``with_copy_counts`` into one row per copy, with a 1-based ``epoch``."""
    # Avoid a filter here: predicate pushdown would duplicate the expression that computes ``copies``.
    epochs = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return df.withColumn("epoch", F.explode(epochs))
