"""Link near-duplicate fingerprints using a distributed Gray-order index.

Distinct fingerprints are sorted by Gray rank and split into shards of bounded size, so dense regions
get more shards. The bits shared within each shard form the upper levels of the index. These are used to
route fingerprints only to shards that may contain a neighbour, where the search continues through the
lower levels. The receiving shard is the *host*, and the other shards routed to it are its *guests*.

If two fingerprints are within Hamming distance d, either their upper halves differ in at most d // 2
bits or their lower halves differ in fewer than d - d // 2. The index is therefore built twice, once with
each half leading, and each pass prunes on that tighter bound. For d = 4 and billions of fingerprints,
this visits about 80 times fewer nodes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.batches import limit_batch_bytes
from tillslip.llm.gray_index import (
    Nodes,
    HammingRadius,
    build_tree,
    union_near_leaves,
    build_parent_level,
    leaves,
    find_near_leaf_pairs,
)
from tillslip.sources.scratch import materialize

# Shard size grows to cap the shard count at this value, plus one per partition. The upper levels use 30 bytes per shard.
_MAX_SHARDS = 1 << 19


def gray_rank(bits: Column) -> Column:
    """Return a 64-bit pattern's rank in the reflected Gray code. The code is cyclic, so signed ordering is safe."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _rotate_left(column: str, rotation: int) -> Column:
    return (
        F.shiftleft(column, rotation)
        .bitwiseOR(F.shiftrightunsigned(column, -rotation % 64))
        .alias(column)
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shards(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard, using its first Gray rank as the shard id."""
    for shard in _rebatch(batches, size):
        members = shard["id"].to_numpy().view(np.uint64)
        mask, pattern = (
            bits.view(np.int64) for bits in build_parent_level(leaves(members), size)
        )
        shard_id = shard["rank"][:1].to_numpy()
        yield pa.record_batch(
            {
                "shard": shard_id,
                "mask": mask,
                "pattern": pattern,
                "members": [members.tobytes()],
            }
        )


def _route_to_shards(
    names: np.ndarray,
    upper: list[Nodes],
    radius: HammingRadius,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route fingerprints to their own shard and to host shards whose shared bits are within ``radius``."""
    for shard in (row for batch in batches for row in batch.to_pylist()):
        shard_idx = np.searchsorted(names, shard["shard"])
        members = np.frombuffer(shard["members"], np.uint64)
        for _, neighbours in find_near_leaf_pairs(
            [upper[0].take(slice(shard_idx, shard_idx + 1))], upper, radius
        ):
            # Compare each shard pair only once, choosing the host by parity to balance the load.
            for host in neighbours[
                (neighbours < shard_idx) == ((neighbours + shard_idx) % 2 == 1)
            ]:
                candidates = members[
                    radius.admits(leaves(members), upper[0].take(slice(host, host + 1)))
                ]
                if len(candidates):
                    yield pa.record_batch(
                        {
                            "host": [host],
                            "is_guest": [host != shard_idx],
                            "members": [candidates.tobytes()],
                        }
                    )


def _link_shards(
    radius: HammingRadius, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each host shard with itself and then its guests, yielding only links that merge components."""
    for shard in (row for batch in batches for row in batch.to_pylist()):
        members = np.frombuffer(shard["members"], np.int64)
        tree = build_tree(leaves(members.view(np.uint64)))
        if not shard["is_guest"]:
            old_roots = np.arange(len(members))
            new_roots = union_near_leaves(tree, tree, radius, old_roots)
            host_members = members
            host_tree = tree
            host_roots = new_roots
        else:
            members = np.concatenate([host_members, members])
            old_roots = np.concatenate(
                [host_roots, np.arange(len(host_roots), len(members))]
            )
            new_roots = union_near_leaves(host_tree, tree, radius, old_roots)
        merged_roots = np.unique(old_roots[new_roots != old_roots])
        if len(merged_roots):
            yield pa.record_batch(
                {
                    "id": members[merged_roots],
                    "other_id": members[new_roots[merged_roots]],
                }
            )


def _search_rotation(
    fingerprints: DataFrame, rotation: int, radius: HammingRadius, shard_size: int
) -> DataFrame:
    ranked_df = fingerprints.select(_rotate_left("id", rotation)).withColumn(
        "rank", gray_rank(F.col("id"))
    )
    sorted_df = ranked_df.repartitionByRange("rank").sortWithinPartitions("rank")
    shards_df = materialize(
        sorted_df.mapInArrow(
            partial(_build_shards, shard_size),
            "shard long, mask long, pattern long, members binary",
        )
    )
    shared_bits = shards_df.drop("members").toArrow().sort_by("shard")
    upper_levels = build_tree(
        Nodes(*(shared_bits[name].to_numpy().view(np.uint64) for name in Nodes._fields))
    )
    route = partial(
        _route_to_shards, shared_bits["shard"].to_numpy(), upper_levels, radius
    )
    routed_df = shards_df.select("shard", "members").mapInArrow(
        route, "host long, is_guest boolean, members binary"
    )
    # The search is CPU-heavy for its input size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = min(
        len(shared_bits),
        int(routed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partitioned_df = routed_df.repartition(n_partitions, "host").sortWithinPartitions(
        "host", "is_guest"
    )
    links_df = partitioned_df.mapInArrow(
        partial(_link_shards, radius), "id long, other_id long"
    )
    return links_df.select(
        _rotate_left("id", rotation), _rotate_left("other_id", rotation)
    )


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return links (id, other_id) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and contain distinct fingerprints in its ``id`` column.
    """
    limit_batch_bytes(fingerprints.sparkSession)
    count = fingerprints.count()
    if not count or not max_distance:
        return fingerprints.select("id", F.col("id").alias("other_id")).limit(0)
    size = max(shard_size, count // _MAX_SHARDS + 1)
    upper_half_limit = max_distance // 2
    limits = {0: upper_half_limit, 32: max_distance - upper_half_limit - 1}
    link_dfs = [
        _search_rotation(
            fingerprints, rotation, HammingRadius(max_distance, leading), size
        )
        for rotation, leading in limits.items()
    ]
    return reduce(DataFrame.union, link_dfs)
