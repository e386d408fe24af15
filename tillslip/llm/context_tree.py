"""Prediction by partial matching (PPM) with static counts: escape method C with exclusion (Moffat, 1990).

A *gram* is a byte and its preceding context, packed into an integer with that byte least significant.
The tree has one level per context length. A node's parent is its context without the oldest byte.
"""

from typing import NamedTuple

import numpy as np

MAX_ORDER = 6


class TreeLevel(NamedTuple):
    """The contexts of one length and their next-byte counts, stored as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    total_in_parent: np.ndarray


def gram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> list[TreeLevel]:
    """Build one level per context length from 0 to ``order``, given the highest-order gram counts."""
    levels: list[TreeLevel] = []
    for length in range(order + 1):
        level_grams, inverse = np.unique(grams & gram_mask(length), return_inverse=True)
        level_counts = np.bincount(inverse, counts)
        contexts, starts, symbols = np.unique(
            level_grams >> 8, return_index=True, return_counts=True
        )
        parent_counts = level_counts
        if levels:
            parent_counts = levels[-1].counts[
                np.searchsorted(levels[-1].grams, level_grams & gram_mask(length - 1))
            ]
        totals = np.add.reduceat(level_counts, starts)
        total_in_parent = np.add.reduceat(parent_counts, starts)
        levels.append(
            TreeLevel(
                level_grams, level_counts, contexts, totals, symbols, total_in_parent
            )
        )
    return levels


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    index = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return index, keys[index] == queries


def code_lengths(levels: list[TreeLevel], grams: np.ndarray) -> np.ndarray:
    """Return the arithmetic code length, in bits, of the last byte of each gram.

    If a context has not seen the byte, it encodes an escape and backs off to its parent, excluding the
    bytes it has seen. After an escape from the empty context, all remaining bytes are equally likely.
    """
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_total = np.zeros(len(grams))
    excluded_symbols = np.zeros(len(grams))
    for length, level in reversed(list(enumerate(levels))):
        gram = grams[pending] & gram_mask(length)
        node, has_context = _search_sorted_keys(level.contexts, gram >> 8)
        gram_idx, has_gram = _search_sorted_keys(level.grams, gram)
        escape_counts = has_context * (level.symbols[node] - excluded_symbols)
        total_counts = level.totals[node] - excluded_total + escape_counts
        coded_counts = np.where(has_gram, level.counts[gram_idx], escape_counts)
        has_symbols = escape_counts > 0
        bits[pending[has_symbols]] += np.log2(
            total_counts[has_symbols] / coded_counts[has_symbols]
        )
        pending = pending[~has_gram]
        node = node[~has_gram]
        has_context = has_context[~has_gram]
        excluded_total = has_context * level.total_in_parent[node]
        excluded_symbols = has_context * level.symbols[node]
    bits[pending] += np.log2(256 - excluded_symbols)
    return bits
