import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.samples import create_df, collect_sorted_rows
from tillslip.operators.components import with_component
from tillslip.operators.similarity import similar_pairs, spanning_links

WORD_SETS_SCHEMA = "id bigint, words array<string>"


def generate_similar_sets():
    """Generate variants near the similarity threshold from base sets of 1 to 70 words in a small vocabulary."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(150)]
    word_sets = [set()]
    for size in [*range(1, 17), 20, 31, 39, 40, 41, 55, 70] * 2:
        pool = vocabulary[: 2 * size + 4]
        base_words = rng.sample(pool, size)
        for _ in range(9):
            sampled_words = rng.sample(base_words, size - rng.randint(0, size // 5 + 1))
            word_sets.append(
                {*sampled_words, *rng.sample(pool, rng.randint(0, size // 5 + 1))}
            )
    return word_sets


def brute_force_similar_pairs(word_sets, threshold):
    return [
        (id_a, id_b, len(a & b))
        for (id_a, a), (id_b, b) in combinations(enumerate(word_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]


def reference_components(num_nodes, edges):
    component_by_node = {node: frozenset([node]) for node in range(num_nodes)}
    for src, dst, *_ in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10)], ids=str
)
def test_similar_pairs_and_connected_components_match_brute_force(spark, threshold):
    word_sets = generate_similar_sets()
    df = create_df(spark, enumerate(map(sorted, word_sets)), WORD_SETS_SCHEMA)
    expected = brute_force_similar_pairs(word_sets, threshold)
    assert (
        collect_sorted_rows(
            similar_pairs(df, threshold), "id_a", "id_b", "shared_words"
        )
        == expected
    )
    assert reference_components(
        len(word_sets), collect_sorted_rows(spanning_links(df, threshold))
    ) == reference_components(len(word_sets), expected)


@pytest.mark.parametrize("choices", [1, 500])
def test_signature_width_does_not_affect_similar_pairs(spark, monkeypatch, choices):
    monkeypatch.setattr(
        "tillslip.operators.similarity._choices_per_set", lambda total_words: choices
    )
    word_sets = generate_similar_sets()
    pairs_df = similar_pairs(
        create_df(spark, enumerate(map(sorted, word_sets)), WORD_SETS_SCHEMA)
    )
    assert collect_sorted_rows(
        pairs_df, "id_a", "id_b", "shared_words"
    ) == brute_force_similar_pairs(word_sets, Fraction(3, 4))


def test_spanning_links_connect_name_variants_without_generating_all_pairs(spark):
    num_variants = 5000
    words = F.array_append(F.lit(list("abcdef")), F.col("id").cast("string")).alias(
        "words"
    )
    edges_df = (
        spanning_links(spark.range(num_variants).select("id", words))
        .filter("id != other_id")
        .distinct()
    )
    assert collect_sorted_rows(edges_df) == [
        (variant_id, 0) for variant_id in range(1, num_variants)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng, num_nodes = random.Random(2), 3000
    nodes = rng.sample(range(num_nodes), num_nodes)
    chain_nodes = nodes[:1000]
    star_nodes = nodes[1000:2000]
    random_nodes = nodes[2000:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((leaf, star_nodes[0]) for leaf in star_nodes),
        *(rng.choices(random_nodes, k=2) for _ in range(500)),
    ]
    components_df = with_component(
        spark.range(num_nodes), create_df(spark, edges, "id bigint, other_id bigint")
    )
    actual = (
        components_df.groupBy("component")
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    assert sorted(sorted(row.ids) for row in actual) == sorted(
        map(sorted, reference_components(num_nodes, edges))
    )
