"""Detect benchmark contamination in training text using suffix arrays.

Each task splits its documents into shards of up to a million words, builds a suffix array per shard and
binary-searches it for every benchmark suffix. This gives the longest verbatim matches and their
positions, per document or per item. The search needs no shuffle, so duplicates and common passages
cannot cause skew.

The benchmark is sent to the tasks in blocks sized by byte count. Each additional block costs one more
scan, of which only the matches are materialized. A single join attaches these matches to their documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.functions.evaluation import with_materialized_column
from tillslip.llm.batches import limit_batch_bytes, map_texts
from tillslip.llm.columns import null_to_empty, with_lookup_columns
from tillslip.llm.suffix_array import SENTINEL, search, build_suffix_array
from tillslip.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_SHARD_WORDS = 1 << 20
# Words consist of digits, letters and non-ASCII bytes, with A-Z lowercased. Every other byte maps to a space.
_FOLDING = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_OVERLAP = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "longest_match": pa.struct({"length": pa.int64(), "start": pa.int64()}),
    }
)


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as token ids.

    For each position, ``item_of`` holds the item index and ``window_at`` holds the length of the window
    starting there, or 0 if there is none.
    """

    item_ids: list[str | None]
    vocabulary: pa.Array
    words: np.ndarray
    suffixes: np.ndarray
    item_of: np.ndarray
    window_at: np.ndarray


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and each text's end offset in that array."""
    normalised = b" ".join([b"", *texts, b""]).translate(_FOLDING)
    in_word = np.frombuffer(normalised, np.uint8) != 0x20
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    offsets = np.r_[0, np.cumsum(boundaries[1::2] - boundaries[::2])]
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalised.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return (
        words,
        np.searchsorted(boundaries, np.cumsum([len(text) + 1 for text in texts])) // 2,
    )


def _encode_block(items: pa.Table, window: int) -> _BenchmarkBlock:
    words, ends = _tokenize(items["text"].to_pylist())
    encoded = words.dictionary_encode()
    lengths = np.diff(ends, prepend=0)
    token_ids = np.insert(encoded.indices.to_numpy(), ends, SENTINEL)
    item_of = np.arange(len(ends)).repeat(lengths + 1)
    remaining_words = ends[item_of] + item_of - np.arange(len(token_ids))
    window_sizes = np.minimum(lengths, window)[item_of]
    arrays = (
        token_ids,
        build_suffix_array(token_ids),
        item_of,
        window_sizes * (remaining_words >= window_sizes),
    )
    return _BenchmarkBlock(
        items["id"].to_pylist(),
        encoded.dictionary,
        *(values.astype(np.int32) for values in arrays),
    )


def _encode_texts(
    block: _BenchmarkBlock, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts with the block's vocabulary, terminating each with a sentinel.

    Return the concatenated token ids and each text's start offset and length.
    """
    words, ends = _tokenize(texts)
    # Out-of-vocabulary words map to the sentinel because, like document boundaries, they end any match.
    token_ids = np.insert(
        pc.index_in(words, block.vocabulary).fill_null(SENTINEL).to_numpy(),
        ends,
        SENTINEL,
    )
    lengths = np.diff(ends, prepend=0)
    return token_ids, ends - lengths + np.arange(len(ends)), lengths


def _iter_shards(
    block: _BenchmarkBlock, words: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard's start offset and token ids. Shards overlap by the length of the longest item."""
    overlap = np.bincount(block.item_of).max()
    for offset in range(0, len(words), _SHARD_WORDS):
        yield offset, np.append(
            words[offset : offset + _SHARD_WORDS + overlap], SENTINEL
        )


def _find_shard_matches(
    block: _BenchmarkBlock, words: np.ndarray
) -> Iterator[tuple[int, np.ndarray, set[int]]]:
    """Yield the length and positions of each match of at least one window, and the items with it as a window."""
    matches = search(
        words,
        build_suffix_array(words),
        block.words,
        block.suffixes,
        block.window_at.max(),
    )
    for length, queries, suffixes, lows, highs in matches:
        window = block.window_at[queries]
        covers_window = (window > 0) & (window <= length)
        is_window = window == length
        # Items with the same passage share a suffix array range, so each range is processed only once.
        items_by_range = defaultdict(set)
        for low, item in zip(
            lows[is_window].tolist(), block.item_of[queries[is_window]].tolist()
        ):
            items_by_range[low].add(item)
        for low, high in set(
            zip(lows[covers_window].tolist(), highs[covers_window].tolist())
        ):
            yield length, suffixes[low:high], items_by_range[low]


def _match_documents(
    block: _BenchmarkBlock, words: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, dict[int, set[int]]]:
    """Return the longest match length starting at each word, and the matched items for each document."""
    match_lengths = np.zeros(len(words), np.int32)
    items_by_doc = defaultdict(set)
    for offset, shard in _iter_shards(block, words):
        for length, positions, items in _find_shard_matches(block, shard):
            np.maximum.at(match_lengths, offset + positions, length)
            for next_doc_idx in set(
                starts.searchsorted(offset + positions, "right").tolist()
            ):
                items_by_doc[next_doc_idx - 1] |= items
    return match_lengths, items_by_doc


def _compute_overlaps(block: _BenchmarkBlock, texts: list[bytes]) -> list[tuple]:
    token_ids, starts, lengths = _encode_texts(block, texts)
    match_lengths, items_by_doc = _match_documents(block, token_ids, starts)
    overlaps = [(length, [], [], None) for length in lengths.tolist()]
    for doc_idx, items in items_by_doc.items():
        doc_match_lengths = match_lengths[starts[doc_idx] :][: lengths[doc_idx]]
        positions = np.arange(len(doc_match_lengths))
        is_hit = np.maximum.accumulate(positions + doc_match_lengths) > positions
        boundaries = np.flatnonzero(
            np.diff(is_hit, prepend=False, append=False)
        ).tolist()
        item_ids = list({block.item_ids[item] for item in items} - {None})
        longest = (
            doc_match_lengths.max(),
            np.flatnonzero(doc_match_lengths == doc_match_lengths.max())[-1],
        )
        overlaps[doc_idx] = (
            len(doc_match_lengths),
            list(zip(boundaries[::2], boundaries[1::2])),
            item_ids,
            longest,
        )
    return overlaps


def _longest_match_per_item(
    block: _BenchmarkBlock, words: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's longest match length, and the minimum of ``labels`` at the starts of those matches."""
    max_lengths, min_labels = np.zeros((2, len(block.item_ids)), np.int64)
    for offset, shard in _iter_shards(block, words):
        matches = search(
            shard, build_suffix_array(shard), block.words, block.suffixes, complete_to=1
        )
        for length, queries, suffixes, lows, highs in matches:
            # Ranges for the same match length are identical or disjoint, so each suffix is scanned once.
            _, unique_idx, inverse = np.unique(
                lows, return_index=True, return_inverse=True
            )
            bounds = np.column_stack([lows, highs])[unique_idx].ravel()
            match_labels = np.minimum.reduceat(
                np.append(labels[offset + suffixes], 0), bounds
            )[::2][inverse]
            items = block.item_of[queries]
            is_longer = length > max_lengths[items]
            is_longest = length >= max_lengths[items]
            max_lengths[items[is_longer]], min_labels[items[is_longer]] = (
                length,
                match_labels[is_longer],
            )
            np.minimum.at(min_labels, items[is_longest], match_labels[is_longest])
    return max_lengths, min_labels


def _find_item_matches(
    block: _BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's longest match per batch. Word labels break ties by document id, then position."""
    item_ids = pa.array(block.item_ids, pa.string())
    for batch in filter(len, batches):
        words, starts, lengths = _encode_texts(block, batch["text"].to_pylist())
        dense_ranks = pc.rank(batch["id"], tiebreaker="dense").to_numpy()
        _, row_by_rank, ranks = np.unique(
            dense_ranks, return_index=True, return_inverse=True
        )
        labels = np.arange(len(words)) + (ranks * len(words) - starts).repeat(
            lengths + 1
        )
        max_lengths, min_labels = _longest_match_per_item(block, words, labels)
        rank, start = np.divmod(min_labels, len(words))
        ids = batch["id"].take(row_by_rank[rank])
        yield pa.record_batch(
            {"id": ids, "item_id": item_ids, "length": max_lengths, "start": start}
        ).filter(max_lengths > 0)


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield one or more encoded benchmark blocks, collecting them to the driver one at a time."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.filter(F.col("text").isNotNull())
    items_df = items_df.select(
        F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary")
    ).distinct()
    n_blocks = ceil(
        (items_df.agg(F.sum(F.length("text") + 16)).first()[0] or 1) / block_bytes
    )
    for block_idx in range(n_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        yield _encode_block(
            (
                block_items
                if len(block_items)
                else pa.table({"id": [None], "text": [b""]})
            ),
            window,
        )


def _overlap_column(documents: DataFrame, text: str, block: _BenchmarkBlock) -> Column:
    return map_texts(
        documents.sparkSession, text, partial(_compute_overlaps, block), _OVERLAP
    )


def _text_digest(text: str) -> Column:
    """Hash the text into a join key. Matches depend only on the text, and ids may be null or duplicated."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def _materialize_matches(
    documents: DataFrame, text: str, block: _BenchmarkBlock
) -> DataFrame:
    """Materialize the overlap of each distinct text that matches this block."""
    texts_df = documents.select(F.col(text).alias("text"))
    overlap_df = with_materialized_column(
        texts_df, "overlap", _overlap_column(texts_df, "text", block)
    )
    matched_df = overlap_df.filter(F.col("overlap.longest_match").isNotNull())
    return materialize(
        matched_df.select(
            _text_digest("text").alias("key"), "overlap.*"
        ).dropDuplicates(["key"])
    )


def _merge_span(merged: Column, span: Column) -> Column:
    last = F.try_element_at(merged, F.lit(-1))
    extended_last = F.array(last.withField("end", F.greatest(last["end"], span["end"])))
    extended_spans = F.concat(
        F.slice(merged, 1, F.greatest(F.size(merged) - 1, F.lit(0))), extended_last
    )
    return F.when(span["start"] <= last["end"], extended_spans).otherwise(
        F.concat(merged, F.array(span))
    )


def _merge_overlaps(left: Column, right: Column) -> Column:
    spans = F.sort_array(F.concat(left["spans"], right["spans"]))
    return F.struct(
        left["n_words"].alias("n_words"),
        F.aggregate(spans, F.slice(spans, 1, 0), _merge_span).alias("spans"),
        F.array_union(left["item_ids"], right["item_ids"]).alias("item_ids"),
        F.greatest(left["longest_match"], right["longest_match"]).alias(
            "longest_match"
        ),
    )


def _with_overlap(
    documents: DataFrame, text: str, blocks: Iterator[_BenchmarkBlock], name: str
) -> DataFrame:
    """Add the overlap across all blocks as column ``name``. The last block is searched without materializing."""
    block, match_dfs = next(blocks), []
    for next_block in blocks:
        match_dfs.append(_materialize_matches(documents, text, block))
        block = next_block
    last_overlap = _overlap_column(documents, text, block)
    if not match_dfs:
        return documents.withColumn(name, last_overlap)
    array_aggs = (
        F.flatten(F.collect_list(column)).alias(column)
        for column in ("spans", "item_ids")
    )
    longest = F.max("longest_match").alias("longest_match")
    prior_overlap_df = materialize(
        reduce(DataFrame.union, match_dfs).groupBy("key").agg(*array_aggs, longest)
    )

    def build_columns(prior_overlap: Column) -> dict[str, Column]:
        return {
            name: F.when(prior_overlap.isNull(), last_overlap).otherwise(
                _merge_overlaps(last_overlap, prior_overlap)
            )
        }

    return with_lookup_columns(
        documents, _text_digest(text), prior_overlap_df, build_columns
    )


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add columns describing each document's verbatim overlap with ``benchmark`` (item_id, text).

    A match is at least ``window`` consecutive words, or an entire item if it is shorter. The added columns
    are ``n_words``, ``hit_spans`` (matched word ranges, zero-based and end-exclusive), ``n_hit`` (matched
    word count), ``item_ids`` (sorted strings) and ``longest_match`` (length and start, the last if tied).

    Null and empty texts have no words, and long texts are not truncated. Items with a null id still match
    but are omitted from ``item_ids``, and duplicate ids are listed once. An empty benchmark matches nothing.
    All input rows are preserved, including duplicates, and empty input gives empty output. Existing columns
    with the same names as the added ones are overwritten.

    If the benchmark exceeds ``block_bytes``, ``documents`` is scanned several times, so materialize it first.
    """
    name = f"overlap_{uuid4().hex}"
    overlap_df = _with_overlap(
        documents, text, _iter_benchmark_blocks(benchmark, window, block_bytes), name
    )
    overlap = F.col(name)
    n_hit = F.aggregate(
        overlap["spans"],
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    output_columns = {
        "n_words": overlap["n_words"],
        "n_hit": n_hit,
        "hit_spans": overlap["spans"],
        "item_ids": F.sort_array(overlap["item_ids"]),
        "longest_match": overlap["longest_match"],
    }
    return overlap_df.withColumns(output_columns).drop(name)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``with_benchmark_overlap`` finds a match, leaving the rest unchanged."""
    name = f"overlap_{uuid4().hex}"
    overlap_df = _with_overlap(
        documents, text, _iter_benchmark_blocks(benchmark, window, block_bytes), name
    )
    return overlap_df.filter(F.col(name)["longest_match"].isNull()).drop(name)


def longest_item_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the longest verbatim match for each ``item_id`` (string): ``length``, document id and ``start``.

    There is no minimum match length, so this shows how close an item is to the window threshold, and how
    much of it remains after decontamination. Lengths and zero-based starts are measured in words. Ties are
    broken by smallest document id (nulls last), then earliest start. Each task shuffles at most one row
    per item.

    Items with no matching word have length 0 and a null location. This includes null and empty items, and
    all items if there are no documents. Items with a null id are dropped, and a duplicate item id gets the
    best match across its texts. Long texts are not truncated, duplicate rows do not affect the result, and
    other columns are ignored.
    """
    limit_batch_bytes(documents.sparkSession)
    texts_df = documents.select(
        F.col(id_column).alias("id"), null_to_empty(text).cast("binary").alias("text")
    )
    schema = (
        texts_df.select("id")
        .schema.toNullable()
        .add("item_id", "string")
        .add("length", "long")
        .add("start", "long")
    )
    matches_df = benchmark.select(
        F.col("item_id").cast("string"), F.lit(0).alias("length")
    )
    for block in _iter_benchmark_blocks(benchmark, 1, block_bytes):
        block_matches_df = texts_df.mapInArrow(
            partial(_find_item_matches, block), schema
        )
        matches_df = matches_df.unionByName(block_matches_df, allowMissingColumns=True)
    best_match = F.min(
        F.struct(-F.col("length"), F.isnull("id"), "id", "start", "length")
    ).alias("best")
    per_item_df = matches_df.dropna(subset="item_id").groupBy("item_id").agg(best_match)
    return per_item_df.select(
        "item_id", "best.length", F.col("best.id").alias(id_column), "best.start"
    )
