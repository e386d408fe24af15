"""Test that every operator and stage handles duplicate rows, all-null rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.samples import create_df, collect_sorted_rows
from tillslip.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    quality,
    queries,
    secret_scan,
    simhash,
    url_filter,
)
from tillslip.sources.scratch import materialize

CONFLICTING_COLUMNS = """
    id row key doc salt count size draw weight content checksum opening piece kept keep_id group_size fingerprint
    component_id component label values quality score LANG_PRED n_words n_hit item_id item_ids secrets address token
    rule regex verdict host path target copies epoch source_size stratum a.b
""".split()


def create_block_rules(df):
    return url_filter.pattern_rules(
        create_df(
            df.sparkSession, [("block", "^ma*")], "verdict string, pattern string"
        )
    )


def table(df, data_dir, name):
    return queries.read_table(df.sparkSession, data_dir, name)


OPERATORS = {
    "language": lambda df, _: language.with_language(
        df, language.train_language_model(df)
    ),
    "mixing": lambda df, _: queries.standard_mix(
        df, mixing.word_count(), mixing.heuristic_quality_weight()
    ),
    "simhash": lambda df, _: simhash.near_duplicate_components(df),
    "overlap": lambda df, data_dir: decontamination.with_benchmark_overlap(
        df, table(df, data_dir, "benchmark")
    ),
    "secrets": lambda df, _: secret_scan.with_secrets(df),
    "quality": lambda df, data_dir: quality.with_quality_score(
        df, quality.train_quality_model(df, table(df, data_dir, "labels"))
    ),
    "copies": lambda df, _: exact_dedup.find_duplicate_groups(df),
    "urls": lambda df, _: url_filter.classify_urls(
        df.withColumn("url", F.concat(F.lit("x://"), "text")), create_block_rules(df)
    ),
    **{
        name: lambda df, data_dir, stage=stage: stage(df.sparkSession, df, data_dir)
        for name, stage in corpus_pipeline.STAGES
    },
}


@pytest.fixture(scope="module")
def documents(spark, corpus_dirs):
    df = queries.read_table(spark, corpus_dirs["awkward"], "documents")
    null_id_df = create_df(
        spark, [(None, None), (None, "ma la pe qu ci ma")], "doc_id bigint, text string"
    )
    return materialize(
        df.union(df.filter("doc_id between 0 and 9")).unionByName(
            null_id_df, allowMissingColumns=True
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(documents, corpus_dirs, name):
    baseline_df = OPERATORS[name](documents, corpus_dirs["awkward"])
    wide_df = OPERATORS[name](
        materialize(
            documents.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        ),
        corpus_dirs["awkward"],
    )
    assert (
        collect_sorted_rows(wide_df, *baseline_df.columns)
        == collect_sorted_rows(baseline_df)
        != []
    )
    if "text" in baseline_df.columns:
        passthrough_df = wide_df.drop(*baseline_df.columns)
        assert {*map(str.lower, CONFLICTING_COLUMNS)} <= {
            *map(str.lower, wide_df.columns)
        }
        assert {value for row in passthrough_df.collect() for value in row} == {"extra"}
    if name not in dict(corpus_pipeline.STAGES):
        assert baseline_df.count() == documents.count()


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.benchmark_overlap,
        queries.secret_findings,
        queries.quality_scores,
    ],
)
def test_row_level_reports_evaluate_udf_once_without_shuffle(
    spark, corpus_dirs, capsys, query
):
    query(spark, corpus_dirs["awkward"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("over_batch(") == 1 and "Exchange" not in plan
