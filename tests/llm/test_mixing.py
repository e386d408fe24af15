import random
import re
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.samples import create_df, collect_sorted_rows
from tillslip.llm import mixing, queries
from tillslip.llm.sampling import uniform_draw

DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def run_mix(spark, rows, weights, **options):
    weights_df = create_df(spark, weights.items(), "source string, weight double")
    return mixing.with_copy_counts(
        create_df(spark, rows, DOCUMENT_SCHEMA),
        weights_df,
        size=F.col("size"),
        quality=F.col("quality"),
        **options,
    )


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, unallocated = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while unallocated > 1e-9:
        under_cap = [source for source in sizes if targets[source] < 2 * sizes[source]]
        for source in under_cap:
            targets[source] += (
                unallocated
                * weights[source]
                / sum(weights[other] for other in under_cap)
            )
        unallocated = sum(
            max(0, targets[source] - 2 * sizes[source]) for source in sizes
        )
        targets = {source: min(targets[source], 2 * sizes[source]) for source in sizes}
    return targets


def test_sampled_size_per_source_is_within_half_a_document_of_target(corpus):
    texts = dict(
        collect_sorted_rows(queries.read_table(*corpus, "documents"), "doc_id", "text")
    )
    by_source = defaultdict(list)
    for row in queries.source_mix(*corpus).collect():
        assert row.size == len(
            re.findall(r"[^\x20\x09-\x0D]+", texts.pop(row.doc_id) or "")
        )
        by_source[row.source].append(row)
    assert not texts
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, copy_counts = by_source[source], {row.copies for row in by_source[source]}
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)


def test_mix_matches_full_sort_per_source(chopped):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice("aaab"), rng.randrange(50), 10 ** rng.uniform(-3, 3))
        for doc_id in range(3000)
    ]
    mixed_df = run_mix(chopped, rows, {"a": 1.0, "b": 1.0}, volume=1.2).withColumn(
        "key", -F.log(uniform_draw("doc_id")) / F.col("quality")
    )
    cumulative_size = defaultdict(int)
    for row in mixed_df.orderBy("key").collect():
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_size[row.source] + row.size / 2 < remainder
        )
        cumulative_size[row.source] += row.size


def test_sampling_is_quality_weighted_and_deterministic(spark, chopped):
    rows = [
        (i, "web", 1, [1.0, 4.0, 0.0, None, float("nan")][i % 5]) for i in range(20_000)
    ]
    sampled_ids, rerun_ids, reseeded_ids = (
        [
            doc_id
            for doc_id, in collect_sorted_rows(
                run_mix(session, rows, {"web": 1.0}, volume=0.05, seed=seed).filter(
                    "copies = 1"
                ),
                "doc_id",
            )
        ]
        for session, seed in [(spark, 0), (chopped, 0), (spark, 1)]
    )
    assert sampled_ids == rerun_ids != reseeded_ids and len(sampled_ids) == 1000
    quality_buckets = [doc_id % 5 for doc_id in sampled_ids]
    assert (
        set(quality_buckets) == {0, 1}
        and 3 < quality_buckets.count(1) / quality_buckets.count(0) < 4.6
    )


def test_handles_unweighted_sources_null_sizes_and_duplicate_rows(spark):
    rows = [
        (1, None, 10, 1.0),
        (1, None, 10, 1.0),
        (None, None, None, 1.0),
        (2, "unlisted", 20, 1.0),
        (3, "", 0, 1.0),
    ]
    mixed_df = run_mix(spark, rows, {None: 1.0, "": 5.0, "absent": 9.0}, volume=1.5)
    assert collect_sorted_rows(mixed_df, "doc_id", "target", "copies") == [
        (None, 60, 3),
        (1, 60, 3),
        (1, 60, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert collect_sorted_rows(
        mixing.explode_copies(mixed_df).filter("doc_id is null"), "epoch"
    ) == [(1,), (2,), (3,)]


def test_excess_volume_caps_every_source_at_max_epochs(spark):
    mixed_df = run_mix(
        spark,
        [(1, "a", 3, 1.0), (2, "b", 7, 1.0)],
        {"a": 1.0, "b": 1.0},
        volume=9,
        max_epochs=2,
    )
    assert collect_sorted_rows(mixed_df, "target", "copies") == [(6, 2), (14, 2)]


def test_mix_plan_computes_quality_weight_once(spark, capsys):
    rows = [(doc_id, "plain words ###", f"source {doc_id % 3}") for doc_id in range(30)]
    documents = (
        create_df(spark, rows, "doc_id bigint, text string, source string")
        .repartition(2)
        .checkpoint()
    )
    mixing.explode_copies(
        queries.standard_mix(
            documents, mixing.word_count(), mixing.heuristic_quality_weight()
        )
    ).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
