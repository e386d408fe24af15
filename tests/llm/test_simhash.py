import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import create_text_df, generate_text
from tests.samples import create_df, collect_sorted_rows
from tillslip.llm import batches, gray_index, hamming_links, queries, simhash
from tillslip.sources.scratch import materialize


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def brute_force_near_pairs(fingerprints: np.ndarray, max_distance: int):
    return zip(
        *np.nonzero(
            np.triu(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
            )
        )
    )


def reference_component_ids(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parents[max_root] = parents[src] = parents[dst] = min_root
    return [find_root(node) for node in range(num_nodes)]


def generate_clustered_fingerprints(rng: random.Random) -> np.ndarray:
    """Generate chains with steps above and below the Hamming threshold, a dense cluster and boundary values."""
    values = {0, 1 << 63, 2**64 - 1}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 3))
        for _ in range(300)
    }
    return np.array(sorted(values), np.uint64)


def test_fingerprints_and_components_match_brute_force(corpus):
    documents = collect_sorted_rows(
        queries.read_table(*corpus, "documents"), "doc_id", "text"
    )
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in documents], np.uint64
    )
    component_ids = reference_component_ids(
        len(fingerprints), brute_force_near_pairs(fingerprints, 4)
    )
    expected = [
        (row[0], f"{bits:016x}", documents[root][0])
        for row, bits, root in zip(documents, fingerprints, component_ids)
    ]
    assert collect_sorted_rows(queries.near_duplicates(*corpus)) == expected


@pytest.mark.parametrize(
    "distance, shard_size", [(4, 9), (4, 10_000), (3, 64), (1, 1), (0, 50)]
)
def test_index_components_match_all_pairs_comparison(chopped, distance, shard_size):
    values = generate_clustered_fingerprints(random.Random(distance))
    index_by_value = {
        value: index for index, value in enumerate(values.view(np.int64).tolist())
    }
    fingerprints_df = materialize(create_df(chopped, zip(index_by_value), "id bigint"))
    links = [
        (index_by_value[src], index_by_value[dst])
        for src, dst in collect_sorted_rows(
            hamming_links.find_spanning_links(fingerprints_df, distance, shard_size)
        )
    ]
    assert reference_component_ids(len(values), links) == reference_component_ids(
        len(values), brute_force_near_pairs(values, distance)
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks_df = spark.range(-300, 300).select(
        F.explode(F.array("id", F.xxhash64("id"))).alias("rank")
    )
    encoded_df = ranks_df.withColumn(
        "code", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    )
    assert encoded_df.filter(
        hamming_links.gray_rank(F.col("code")) != F.col("rank")
    ).isEmpty()


@pytest.mark.parametrize(
    "bits, components", [(64, 2**14), (14, 1)], ids=["scattered", "dense"]
)
def test_search_prunes_most_candidate_pairs(monkeypatch, bits, components):
    ranks = np.arange(2**14, dtype=np.uint64) << bits - 14 | np.random.default_rng(
        1
    ).integers(2 ** (bits - 14), size=2**14, dtype=np.uint64)
    tree = gray_index.build_tree(gray_index.leaves(ranks ^ ranks >> 1))
    original_admits = gray_index.HammingRadius.admits
    pair_counts = []

    def spy_admits(radius, left, right):
        pair_counts.append(len(left.mask))
        return original_admits(radius, left, right)

    monkeypatch.setattr(gray_index.HammingRadius, "admits", spy_admits)
    assert (
        len(
            set(
                gray_index.union_near_leaves(
                    tree, tree, gray_index.HammingRadius(4, 2), np.arange(2**14)
                )
            )
        )
        == components
    )
    assert sum(pair_counts) < 0.05 * 2**28


def test_deduplication_keeps_one_document_per_component(spark):
    rng = random.Random(4)
    original = generate_text(rng, 3000)
    unrelated = generate_text(rng, 3000)
    documents_df = create_text_df(
        spark,
        [
            unrelated,
            original + " more",
            original,
            original.replace("sk", "SK"),
            None,
            " ",
        ],
    )
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(documents_df), "doc_id"
    ) == [(0,), (1,), (4,)]


@pytest.mark.parametrize("portion_bytes", [1, 9])
def test_shingles_span_chunk_boundaries(monkeypatch, portion_bytes):
    monkeypatch.setattr(batches, "PORTION_BYTES", portion_bytes)
    for text in (
        f"  {generate_text(random.Random(num_words), num_words)}\n\n"
        for num_words in range(12)
    ):
        assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(
            text
        )


def test_long_text_fingerprint_includes_all_shingles():
    text = "a b " * 40_000 + generate_text(random.Random(1), 20) * 5000
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_duplicate_doc_ids_do_not_drop_components(spark):
    bread = "a loaf of brown bread"
    milk = "two litres of fresh milk"
    rows = [(1, bread), (2, bread), (5, bread), (5, milk), (7, milk), (7, bread)]
    deduplicated_df = simhash.drop_near_duplicates(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert collect_sorted_rows(deduplicated_df) == [(1, bread), (5, bread), (5, milk)]
