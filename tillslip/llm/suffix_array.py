"""Suffix arrays over word ids, with prefix-doubling construction and batched pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Terminates every sequence. Never matches any value, including itself.
SENTINEL = -1


class Matches(NamedTuple):
    """The ``queries`` whose first ``length`` words are a prefix of each suffix in ``suffixes[low:high]``."""

    length: int
    queries: np.ndarray
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    is_run_start = np.r_[True, values[1:] != values[:-1]]
    return np.maximum.accumulate(np.arange(len(values)) * is_run_start)


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return the positions of all non-sentinel words, sorted by the suffix starting at each.

    Each pass doubles the sorted prefix length and processes only suffixes that are still tied (Larsson and
    Sadakane, 2007). Sentinels get distinct ranks below all words, so no tie extends past a sentinel.
    """
    is_sentinel = words == SENTINEL
    num_sentinels = int(is_sentinel.sum())
    tied = np.flatnonzero(~is_sentinel)
    suffixes = np.empty(len(tied), np.intp)
    ranks = np.where(is_sentinel, np.cumsum(is_sentinel) - 1, num_sentinels)
    keys, sorted_length = words[tied], 1
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        starts = _run_starts(keys[order])
        old_ranks = ranks[tied]
        ranks[tied] = new_ranks = old_ranks + starts - _run_starts(old_ranks)
        is_unique = np.bincount(starts)[starts] == 1
        suffixes[new_ranks[is_unique] - num_sentinels] = tied[is_unique]
        tied = tied[~is_unique]
        keys = ranks[tied] * len(words) + ranks[tied + sorted_length]
        sorted_length *= 2
    return suffixes


def search(
    words: np.ndarray,
    suffixes: np.ndarray,
    query_words: np.ndarray,
    queries: np.ndarray,
    complete_to: int,
) -> Iterator[Matches]:
    """Binary-search for the suffixes of ``query_words`` at ``queries``, adding a word per pass until none match.

    Each query tracks a range of the suffix array. The range and the next word form a composite sort key,
    and ranges with no remaining queries are pruned. Search is fastest when queries are in suffix order.

    Every match of up to ``complete_to`` words is reported. Beyond that, a query is dropped once all its
    matches are suffixes of the preceding query's matches, which keeps the cost of a long overlap linear.
    """
    low = np.zeros(len(queries), np.int64)
    high = np.full(len(queries), len(suffixes))
    range_starts = np.zeros(len(suffixes), np.int64)
    length = 0
    while len(queries):
        keys = (range_starts << 32) + words[suffixes + length]
        query_keys = (low << 32) + query_words[queries + length]
        occurrences = high - low
        low = keys.searchsorted(query_keys)
        high = keys.searchsorted(query_keys, "right")
        is_active = (low < high) & (query_words[queries + length] != SENTINEL)
        if length >= complete_to:
            by_position = np.argsort(queries)
            previous = by_position[:-1]
            current = by_position[1:]
            is_suffix = (queries[previous] + 1 == queries[current]) & (
                (high - low)[previous] == occurrences[current]
            )
            is_active[current] &= ~(is_active[previous] & is_suffix)
        queries = queries[is_active]
        low = low[is_active]
        high = high[is_active]
        length = length + 1
        yield Matches(length, queries, suffixes, low, high)
        range_starts = _run_starts(keys)
        in_active_range = np.bincount(low, minlength=len(keys))[range_starts] > 0
        suffixes = suffixes[in_active_range]
        range_starts = range_starts[in_active_range]
