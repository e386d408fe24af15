import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import create_text_df, generate_text, write_corpus
from tests.samples import create_df, collect_sorted_rows
from tillslip.llm import decontamination, queries, queries_sql
from tillslip.llm.suffix_array import SENTINEL, build_suffix_array
from tillslip.sources.scratch import materialize


def reference_overlap(text: str, items: list[str], window: int) -> tuple:
    """Compute benchmark overlap by brute force, extending a match from every pair of text and item offsets."""
    words = text.split()
    hits = set()
    item_ids = set()
    matches = []
    for item_id, item in enumerate(map(str.split, items)):
        for start, item_start in np.ndindex(len(words), len(item)):
            pairs = zip([*words[start:], None], [*item[item_start:], ""])
            length = next(
                pos
                for pos, (text_word, item_word) in enumerate(pairs)
                if text_word != item_word
            )
            if length >= min(window, len(item)):
                hits.update(range(start, start + length))
                item_ids.add(str(item_id))
                matches.append((length, start))
    starts, ends = (
        sorted(pos + shift for pos in hits if pos + step not in hits)
        for shift, step in [(0, -1), (1, 1)]
    )
    longest = dict(zip(["length", "start"], max(matches))) if matches else None
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return len(words), len(hits), spans, sorted(item_ids), longest


def test_overlap_report_matches_sql_ngram_join(corpus):
    assert_matches_sql(
        queries.benchmark_overlap(*corpus), queries_sql.BENCHMARK_OVERLAP, corpus[1]
    )


def test_tokenization_matches_sql(spark, tmp_path):
    texts = [
        f"x one{chr(codepoint)}two {chr(codepoint)}"
        for codepoint in [*range(0x180), 0x2028, 0x212A, 0x1F35E]
    ]
    documents = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        benchmark=enumerate(["ONE, two", "k", "É", "oneZtwo", "7"]),
    )
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries_sql.BENCHMARK_OVERLAP,
        data_dir,
    )


@pytest.mark.parametrize(
    "alphabet", [[SENTINEL], [0], [0, 1], [SENTINEL, 0, 0, 0, 1, 7]]
)
def test_suffix_array_is_sorted(alphabet):
    words = [*random.Random(1).choices(alphabet, k=400), SENTINEL]

    def suffix_sort_key(start):
        return words[start : words.index(SENTINEL, start)], start

    expected = sorted(
        (start for start, word in enumerate(words) if word != SENTINEL),
        key=suffix_sort_key,
    )
    assert build_suffix_array(np.array(words)).tolist() == expected


@pytest.mark.parametrize(
    "window, block_bytes, shard_words", [(1, 9999, 9999), (6, 9999, 13), (5, 150, 9999)]
)
def test_overlap_in_repetitive_text_matches_brute_force(
    chopped, monkeypatch, window, block_bytes, shard_words
):
    monkeypatch.setattr(decontamination, "_SHARD_WORDS", shard_words)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("aaabbc", k=rng.randrange(50))) for _ in range(60)
    ] + ["a " * 70, "z"]
    items = [
        " ".join(rng.choices("aabbcd", k=rng.randint(4, 16))) for _ in range(12)
    ] + ["a " * 20, texts[5], ""]
    benchmark = create_text_df(chopped, items, "item_id")
    overlap_df = decontamination.with_benchmark_overlap(
        create_text_df(chopped, texts),
        benchmark,
        window=window,
        block_bytes=block_bytes,
    )
    assert [row[2:] for row in collect_sorted_rows(overlap_df)] == [
        reference_overlap(text, items, window) for text in texts
    ]
    clean_df = decontamination.drop_contaminated(
        create_text_df(chopped, texts),
        benchmark,
        window=window,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        overlap_df.filter("n_hit = 0"), "doc_id", "text"
    )


@pytest.mark.parametrize("session", ["spark", "chopped"])
def test_additional_blocks_materialize_matches_without_text(
    request, session, monkeypatch, capsys
):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [generate_text(rng, 15, "south") for _ in range(8)]
    contaminated = [(None, " ".join(items))] * 30 + [(0, item) for item in items]
    clean = [(None, None), *((key, generate_text(rng, 40)) for key in range(100))]
    documents = create_df(spark, contaminated + clean, "key bigint, overlap string")
    benchmark = create_text_df(spark, items, "item_id")
    overlap_df = decontamination.with_benchmark_overlap(
        documents, benchmark, block_bytes=300, text="overlap"
    )
    overlap_df.explain()
    assert capsys.readouterr().out.count("over_batch(") == 1
    assert collect_sorted_rows(overlap_df) == collect_sorted_rows(
        decontamination.with_benchmark_overlap(documents, benchmark, text="overlap")
    )
    assert len(materialized) > 2 and all(
        df.count() <= 9 and "string" not in dict(df.dtypes).values()
        for df in materialized
    )


def test_match_requires_ten_words_in_one_document(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [
        " ".join(words[:6]),
        " ".join(words[6:]),
        " ".join(words[:9]),
        "Well: " + ",\n".join(words[2:]).upper(),
    ]
    clean_df = decontamination.drop_contaminated(
        create_text_df(spark, texts).coalesce(1),
        create_text_df(spark, [" ".join(words)], "item_id"),
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(0,), (1,), (2,)]


def test_finds_long_item_at_end_of_long_text(spark):
    rng = random.Random(2)
    item = generate_text(rng, 5000, "south")
    documents = create_text_df(spark, [generate_text(rng, 1000) * 700 + item])
    benchmark = create_text_df(spark, [item], "item_id")
    overlap_df = decontamination.with_benchmark_overlap(documents, benchmark).select(
        "n_hit", "longest_match.*"
    )
    assert collect_sorted_rows(overlap_df) == [(5000, 5000, 700_000)]


def reference_longest_match(item: str, documents: list[tuple]) -> tuple:
    """Find the item's longest match by brute force, checking every word n-gram of every document."""
    matches = [
        (start - end, doc_id is None, doc_id or 0, start, doc_id)
        for doc_id, text in documents
        for start, end in combinations(range(len((text or "").split()) + 1), 2)
        if f" {' '.join(text.split()[start:end])} " in f" {item} "
    ]
    neg_length, _, _, start, doc_id = min(
        matches, key=lambda match: match[:4], default=(0, None, None, None, None)
    )
    return -neg_length, doc_id, start


@pytest.mark.parametrize("block_bytes, shard_words", [(9999, 13), (200, 9999)])
def test_longest_match_per_item_matches_brute_force(
    chopped, monkeypatch, block_bytes, shard_words
):
    monkeypatch.setattr(decontamination, "_SHARD_WORDS", shard_words)
    rng = random.Random(shard_words)
    texts = [
        " ".join(rng.choices("aaabbc", k=rng.randrange(30))) for _ in range(50)
    ] + ["a " * 40, "", None]
    rows = [(rng.choice([None, *range(-3, 20)]), text) for text in texts] + [
        (None, "x y")
    ] * 2
    items = [" ".join(rng.choices("aabbcd", k=rng.randint(1, 16))) for _ in range(12)]
    items += ["a " * 20, texts[5], "y", "z", ""]
    documents = create_df(chopped, rows, "doc_id bigint, text string").selectExpr(
        "*", "1 as length", "2 as item_id"
    )
    matches_df = decontamination.longest_item_matches(
        documents, create_text_df(chopped, items, "item_id"), block_bytes=block_bytes
    )
    expected = {
        str(item_id): reference_longest_match(item, rows)
        for item_id, item in enumerate(items)
    }
    assert {row.item_id: row[1:] for row in matches_df.collect()} == expected


def test_returns_one_row_per_item_id_with_null_or_empty_inputs(spark):
    items = [(1, "one"), (1, "two three"), (2, None), (None, "one two")]
    documents = create_text_df(spark, ["One, two, three."])
    benchmark = create_df(spark, items, "item_id bigint, text string")
    find_matches = decontamination.longest_item_matches
    assert collect_sorted_rows(find_matches(documents, benchmark)) == [
        ("1", 2, 0, 1),
        ("2", 0, None, None),
    ]
    assert collect_sorted_rows(find_matches(documents.limit(0), benchmark)) == [
        ("1", 0, None, None),
        ("2", 0, None, None),
    ]
    assert collect_sorted_rows(find_matches(documents, benchmark.limit(0))) == []
