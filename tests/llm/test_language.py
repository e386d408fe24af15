import random
import zlib
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, create_text_df, generate_text
from tests.samples import create_df, collect_sorted_rows
from tillslip.llm import context_tree, language, queries
from tillslip.llm.sampling import bounded_sample

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    """Compute the code length in bits using naive PPM-C with exclusion, one byte and one context at a time."""

    def get_byte_contexts(data):
        padded = b"\xff" * order + data
        return [
            ([padded[i + skip : i + order] for skip in range(order + 1)], byte)
            for i, byte in enumerate(data)
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        pair for data in training_texts for pair in get_byte_contexts(data)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in counts_by_context[context].items()
                if symbol not in excluded
            }
            if counts:
                bits += log2(
                    (sum(counts.values()) + len(counts)) / counts.get(byte, len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(1)
    return [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 6)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return language.train_language_model(create_df(spark, examples, LABELLED_SCHEMA))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(chopped, examples, order, monkeypatch):
    model = language.train_language_model(
        create_df(
            chopped, [*examples, (98, None, "west"), (99, "x", None)], LABELLED_SCHEMA
        ),
        order=order,
    )
    texts = [
        b"",
        examples[0][1].encode(),
        b"",
        "never seen: 🍞".encode(),
        generate_text(random.Random(5), 60, "east").encode(),
    ]
    training_texts = {
        lang: [text.encode() for _, text, label in examples if label == lang]
        for lang in sorted(SYLLABLES)
    }
    expected = [
        [
            reference_code_length(training_texts[lang], text, order)
            for lang in training_texts
        ]
        for text in texts
    ]
    monkeypatch.setattr(language, "_WINDOW_BYTES", 37)
    assert language.text_code_lengths(model, texts) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"ull", b"xsk", b"xyz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -context_tree.code_lengths(model.trees["north"], ngrams)
    ).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.with_language(
        create_text_df(spark, EDGE_CASE_TEXTS), model
    )
    for text, lang, score in collect_sorted_rows(
        predictions_df, "text", "lang_pred", "score"
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = (
        generate_text(rng, 1000, "north") * 300
        + generate_text(rng, 1000, "south") * 900
    )
    assert (
        language.with_language(create_text_df(spark, [text]), model).first().lang_pred
        == "south"
    )


def test_ties_break_alphabetically_and_are_filtered_out(spark):
    ambiguous_df = create_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    model = language.train_language_model(ambiguous_df)
    assert (
        collect_sorted_rows(
            language.with_language(ambiguous_df, model), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )
    assert language.filter_by_language(ambiguous_df, model).isEmpty()


def test_filter_keeps_only_requested_languages(spark, model, examples):
    filtered_df = language.filter_by_language(
        create_df(spark, [*examples, (99, "42", "east")], LABELLED_SCHEMA),
        model,
        languages=["east"],
    )
    assert collect_sorted_rows(filtered_df) == [
        row for row in examples if row[2] == "east"
    ]


def test_accuracy_on_held_out_documents(spark, corpus_dirs):
    documents = queries.read_table(spark, corpus_dirs["ordinary"], "documents")
    rows = (
        queries.document_languages(spark, corpus_dirs["ordinary"])
        .join(documents, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_training_excludes_held_out_labels(spark, examples):
    rows = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else lang)
        for doc_id, text, lang in examples
    ]
    assert any(lang == "secret" for _, _, lang in rows)
    assert set(
        queries.train_standard_language_model(
            create_df(spark, rows, LABELLED_SCHEMA)
        ).trees
    ) == set(SYLLABLES)


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn(
        "label", F.when(F.col("id") < 7, "rare").otherwise("common")
    )
    sample_a, sample_b = (
        collect_sorted_rows(
            bounded_sample(df.repartition(num_partitions), "id", 20, per="label")
        )
        for num_partitions in (1, 9)
    )
    assert sample_a == sample_b
    assert Counter(label for _, label in sample_a) == {"rare": 7, "common": 20}
