"""Predefined corpus reports. Each applies one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillslip.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    quality,
    secret_scan,
    simhash,
    url_filter,
)
from tillslip.sources.scratch import materialize

# Weights are assigned to sources round-robin. The mix targets 1.5x the corpus size, with at most 2 epochs per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2

GOOD_QUALITY_THRESHOLD = 0.7

# (verdict, host, path prefix)
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Block advertising, gambling, pharmacy spam and non-prose pages. These apply only when no site rule matches.
PATTERN_RULES = (
    ("block", "||ads^"),
    ("block", "||spam^"),
    ("block", "^bets."),
    ("block", "^casino."),
    ("block", "^pills."),
    ("block", "/wp-login.php"),
    ("block", "/cart^*add="),
    ("block", ".exe|"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _literal_table(
    spark: SparkSession, rows: Sequence[tuple[str, ...]], *columns: str
) -> DataFrame:
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(values)).toDF(*columns)


def train_standard_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train a language identification model, holding out a third of the documents."""
    return language.train_language_model(documents.filter(~_in_fold(1, 3)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out of training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.with_language(
        documents, train_standard_language_model(documents)
    )
    return predictions.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "lang_pred", "score", "code_bits"
    )


def standard_mix(
    documents: DataFrame, size: Column, quality_weight: Column
) -> DataFrame:
    """Add each document's copy count using the standard source weights, volume and epoch limit."""
    weights = mixing.assign_cyclic_weights(documents, MIX_WEIGHTS)
    return mixing.with_copy_counts(
        documents,
        weights,
        size=size,
        quality=quality_weight,
        volume=MIX_VOLUME,
        max_epochs=MIX_MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix. Sampling favours plain prose."""
    metric_columns = mixing.word_count().alias(
        "size"
    ), mixing.heuristic_quality_weight().alias("quality")
    metrics = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", *metric_columns
        )
    )
    mixed = standard_mix(metrics, F.col("size"), F.col("quality"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash over 4-word shingles, and its cluster at a Hamming distance of up to 4."""
    components = simhash.near_duplicate_components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, based on matches of 10 or more words, and the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce("longest_match.length", F.lit(0)).alias("longest_match_words"),
        F.col("longest_match.start").alias("longest_match_start"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with a quarter of the labels held out of training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, 4)
    scored = quality.with_quality_score(
        documents, quality.train_quality_model(documents, labels.filter(~held_out))
    )
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest id in each group as kept."""
    return exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a ``pattern``."""
    sites = url_filter.site_rules(
        _literal_table(spark, SITE_RULES, "verdict", "host", "path"), priority=1
    )
    patterns = url_filter.pattern_rules(
        _literal_table(spark, PATTERN_RULES, "verdict", "pattern"), priority=0
    )
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), sites.union(patterns)
    )
    is_site_rule = F.col("priority") == 1
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )
