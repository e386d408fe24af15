import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.llm.corpora import create_text_df
from tests.samples import create_df, collect_sorted_rows
from tillslip.llm import exact_dedup, queries, queries_sql


def test_duplicate_report_matches_sql_group_by(corpus):
    assert_matches_sql(
        queries.exact_duplicates(*corpus), queries_sql.EXACT_DUPLICATES, corpus[1]
    )


@pytest.mark.parametrize("checksums", [2**62, 2], ids=["sound", "colliding"])
@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_merges_groups_across_batches_and_partitions(
    chopped, monkeypatch, keep, choose, checksums
):
    rng = random.Random(1)
    groups = defaultdict(list)
    original_xxhash64 = F.xxhash64
    texts = [
        "one opening " * 9 + rng.choice(["hot", "hot", str(rng.randrange(60))])
        for _ in range(400)
    ]
    for i, text in enumerate(texts):
        groups[text].append(i)
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda *columns: F.pmod(original_xxhash64(*columns), F.lit(checksums)),
    )
    groups_df = exact_dedup.find_duplicate_groups(
        create_text_df(chopped, texts), keep=keep
    ).drop("text_sha256")
    assert collect_sorted_rows(groups_df) == sorted(
        (doc_id, choose(ids), len(ids), doc_id == choose(ids))
        for ids in groups.values()
        for doc_id in ids
    )
    deduped_df = exact_dedup.drop_exact_duplicates(
        create_text_df(chopped, texts), keep=keep
    )
    assert collect_sorted_rows(deduped_df) == sorted(
        (choose(ids), text) for text, ids in groups.items()
    )


def test_sort_spreads_skewed_group_across_partitions(chopped):
    sorted_df = exact_dedup._sort_by_content(
        chopped.range(5000), F.lit(b"same"), "smallest"
    )
    assert (
        max(
            count
            for _, count in sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(chopped):
    rows = [(None, "a"), (5, "a"), *[(7, "b")] * 20, (None, None), (None, "")]
    documents = create_df(chopped, rows, "doc_id bigint, text string")
    deduped_df = exact_dedup.find_duplicate_groups(documents).filter("kept")
    assert collect_sorted_rows(deduped_df, "doc_id", "group_size") == [
        (None, 2),
        (5, 2),
        (7, 20),
    ]
    assert collect_sorted_rows(
        exact_dedup.drop_exact_duplicates(documents), "doc_id"
    ) == [(None,), (5,), (7,)]


def test_compares_full_normalised_text_and_preserves_original_rows(spark):
    prefix = "x" * 5_000_000
    texts = [prefix + "a", prefix + "b", " Ünd\u00a0 so\n", "ünd so", prefix + "A"]
    deduped_df = exact_dedup.drop_exact_duplicates(
        create_text_df(spark, texts), normalise=exact_dedup.fold_case_and_space
    )
    assert collect_sorted_rows(deduped_df) == list(enumerate(texts[:3]))


def test_preserves_extra_columns_of_any_type(chopped):
    exprs = (
        "map('k', array(1, null))",
        "timestamp '1969-01-01 01:02:03.000004'",
        "1.50BD",
        "struct(x'00ff')",
    )
    extra_columns = {f"further_{i}": F.expr(expr) for i, expr in enumerate(exprs)}
    documents = create_text_df(chopped, ["same", "same"]).withColumns(extra_columns)
    assert (
        exact_dedup.drop_exact_duplicates(documents).collect()
        == documents.filter("doc_id = 0").collect()
    )
