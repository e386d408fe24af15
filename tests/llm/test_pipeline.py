import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import SYLLABLES, generate_text, write_corpus
from tests.samples import collect_sorted_rows
from tillslip.llm import queries
from tillslip.sources.scratch import materialize


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(rng, 1500, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 8)
    ]
    item = generate_text(rng, 30)
    bad_rows = [
        (100, None, "north"),
        (101, "1 2 3", None),
        (-1, *clean_rows[0][1:]),
        (102, clean_rows[1][1] + " la", "south"),
        (103, f"{generate_text(rng, 200)} {item}", "north"),
    ]
    documents = [(*row, "ab"[row[0] % 2], 0) for row in clean_rows + bad_rows]
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=[(1, item)])

    docs, removed_ids = queries.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(output_df)
        ) < set(collect_sorted_rows(docs))
        removed_ids.append(
            [
                doc_id
                for doc_id, in collect_sorted_rows(docs.exceptAll(output_df), "doc_id")
            ]
        )
        docs = output_df
    assert removed_ids == [[100, 101], [-1], [102], [103]]

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(
        mixed_df.filter("epoch = 1"), *docs.columns
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("a", 24),
        ("b", 12),
    ]


def test_mix_has_no_duplicates_per_epoch_and_keeps_most_documents(corpus):
    documents = queries.read_table(*corpus, "documents")
    mixed_df = corpus_pipeline.run(*corpus)
    assert (
        mixed_df.count()
        == mixed_df.select("text", "epoch").distinct().count()
        >= documents.count() / 2
    )
    assert mixed_df.filter(F.col("text").isNull() | (F.col("epoch") > 2)).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dirs, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    first_stage, second_stage = corpus_pipeline.STAGES[:2]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (second_stage[0], failing_stage)]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, corpus_dirs["awkward"], str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), second_stage]
    )
    corpus_pipeline.main([corpus_dirs["awkward"], str(tmp_path)])
    first_stage_df = spark.read.parquet(str(tmp_path / first_stage[0]))
    assert (
        capsys.readouterr().out
        == f"{first_stage_df.select('text').distinct().count()} rows in the mix\n"
    )
