"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous one's full output.

A stage takes the SparkSession, the documents and the input table directory. Its output is written as
Parquet to shared storage, so losing an executor only reruns tasks of the current stage. Every stage
accepts empty input, processes texts without truncation, and passes extra columns through. Duplicate rows
are kept or dropped together, except in exact deduplication, which keeps only one of them.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillslip.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    queries,
    simhash,
)
from tillslip.session import build_session
from tillslip.sources.files import FileSystem
from tillslip.sources.scratch import create_temp_dir, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, letterless or of ambiguous language. Drops all rows if none are labelled."""
    return language.filter_by_language(
        docs, queries.train_standard_language_model(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per SimHash connected component (Hamming distance <= 4). Wordless texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark word 10-gram or an entire shorter item. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, treating null as its own source. Mix columns overwrite same-named inputs."""
    return mixing.explode_copies(
        queries.standard_mix(
            docs, mixing.word_count(), mixing.heuristic_quality_weight()
        )
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Stage outputs only last for the lifetime of the application unless ``work_dir`` is given. Rerunning with
    the same ``work_dir`` and inputs resumes after the last completed stage.
    """
    work_dir = work_dir or create_temp_dir(spark, "corpus")
    fs = FileSystem(spark, work_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{work_dir}/{name}"
        staging_path = f"{work_dir}/{name}-attempt-{uuid4().hex}"
        if not fs.exists(output_path):
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work_dir", help="shared folder that gets each stage's result")
    args = parser.parse_args(argv)
    print(
        f"{run(build_session(), args.data_dir, args.work_dir).count()} rows in the mix"
    )


if __name__ == "__main__":
    main()
