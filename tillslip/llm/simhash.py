"""Near-duplicate detection by SimHash (Charikar, 2002).

Texts are read once, and only their fingerprints are passed downstream. Fingerprints are deduplicated
before the search, so any number of exact duplicates takes a single index entry.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillslip.llm.batches import map_texts, iter_text_chunks
from tillslip.llm.hamming_links import find_spanning_links
from tillslip.operators.components import with_component
from tillslip.operators.skew import broadcast_if_small, lookup_join
from tillslip.sources.scratch import materialize

HASH_SEED = 42


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles of each text chunk, carrying trailing words over to the next chunk."""
    words, has_shingles = [], False
    for chunk in iter_text_chunks(text):
        words += chunk.lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield [b" ".join(words)]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits that are set in more than half of the shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _batch_fingerprints(shingle_words: int, texts: list[bytes]) -> list[int]:
    return [fingerprint(text, shingle_words) for text in texts]


def _find_non_singleton_components(
    hashed: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the ``component_id`` of each fingerprint whose component has more than one document."""
    grouped = hashed.groupBy(F.col("fingerprint").alias("id"))
    nodes = materialize(
        grouped.agg(F.min("doc").alias("first_doc"), F.count("*").alias("copies"))
    )
    edges = materialize(find_spanning_links(nodes, max_distance, shard_size))
    endpoints = edges.select(F.explode(F.array("id", "other_id")).alias("id"))
    connected_nodes = materialize(nodes.join(endpoints.distinct(), "id", "left_semi"))
    members = materialize(with_component(connected_nodes, edges))
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    )
    near_matches = lookup_join(
        members, component_ids, ["component"], stored=True
    ).select("id", "component_id")
    exact_matches = nodes.filter(F.col("copies") > 1).select("id", "first_doc")
    by_fingerprint = near_matches.union(exact_matches).groupBy(
        F.col("id").alias("fingerprint")
    )
    return materialize(by_fingerprint.agg(F.min("component_id").alias("component_id")))


def near_duplicate_components(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1 << 18,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` (bigint) and the smallest id in its connected component.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle, and long texts are not truncated. Tied bits are set to 0.
    Null and empty texts have fingerprint 0, which is matched like any other. Fingerprints within a
    Hamming distance of ``max_distance`` are connected, and connections are transitive.

    Duplicate rows are preserved, a null id is never chosen as a component's id, empty input returns no
    rows, and other columns are ignored. ``shard_size`` limits task memory and does not affect the result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("a shingle needs a word, and a distance cannot be negative")
    simhash = map_texts(
        documents.sparkSession,
        text,
        partial(_batch_fingerprints, shingle_words),
        pa.int64(),
    )
    hashed = materialize(
        documents.select(F.col(id_column).alias("doc"), simhash.alias("fingerprint"))
    )
    components = _find_non_singleton_components(hashed, max_distance, shard_size)
    labelled = lookup_join(hashed, components, ["fingerprint"], "left", stored=True)
    component_id = F.coalesce("component_id", "doc").alias("component_id")
    return labelled.select(F.col("doc").alias(id_column), "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each component unchanged.

    Documents are identified by id. Rows that share an id are all kept if it is the smallest in any
    component, so no component is lost. Rows with a null id are also kept.
    """
    components = near_duplicate_components(
        documents,
        shingle_words=shingle_words,
        max_distance=max_distance,
        text=text,
        id_column=id_column,
    )
    is_duplicate = F.bool_and(F.col(id_column) != F.col("component_id")).alias(
        "follows"
    )
    duplicate_ids = materialize(
        components.groupBy(F.col(id_column).alias("id"))
        .agg(is_duplicate)
        .filter("follows")
        .select("id")
    )
    return documents.join(
        broadcast_if_small(duplicate_ids),
        documents[id_column] == duplicate_ids["id"],
        "left_anti",
    )
