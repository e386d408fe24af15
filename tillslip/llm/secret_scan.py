"""Scan texts for credentials using a single deterministic finite automaton (DFA) for all rules.

The combined DFA scans each batch of texts once in reverse, so its state at each byte identifies the
rules with a match starting there. The cost of that pass is independent of the number of rules. Only
the matches are rescanned to find their end offsets. No shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillslip.llm.automaton import (
    BOUNDARY,
    find_accepting_positions,
    compile_automaton,
    longest_match,
)
from tillslip.llm.batches import map_texts


class SecretRule(NamedTuple):
    """A regular expression over UTF-8 bytes, without anchors, lookarounds or backreferences.

    A match is dropped if it (or its ``secret`` group, if defined) is shorter than ``min_length`` bytes.
    This is cheaper than counted repetition, which multiplies the DFA states of the other rules.
    """

    kind: str
    pattern: str
    min_length: int = 0


# Assignments to credential names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40
    ),
    SecretRule("bearer", r"Bearer (?P<secret>[A-Za-z0-9+/_.=-]+)", 24),
    SecretRule(
        "url_password", r"://[A-Za-z0-9_.%-]+:(?P<secret>[A-Za-z0-9_.%!$*+=-]+)@", 4
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 24),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretScanner:
    """Compiles secret rules into DFAs and scans texts for matches."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = list(rules)
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        self.beginnings = compile_automaton(
            self.patterns, anywhere=True, backwards=True
        )
        self.endings = [
            compile_automaton([pattern], anywhere=False) for pattern in self.patterns
        ]

    def _is_long_enough(self, rule_index: int, matched_bytes: bytes) -> bool:
        pattern = self.patterns[rule_index]
        secret = (
            pattern.fullmatch(matched_bytes)["secret"]
            if "secret" in pattern.groupindex
            else matched_bytes
        )
        return len(secret or b"") >= self.rules[rule_index].min_length

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for each rule's non-overlapping leftmost-longest matches."""
        reverse_positions, states = find_accepting_positions(
            self.beginnings, data[::-1]
        )
        positions = len(data) - 1 - reverse_positions[::-1]
        accepting_states = states[::-1]
        for rule_index, forward_dfa in enumerate(self.endings):
            starts = positions[self.beginnings.accepts[accepting_states, rule_index]]
            end = 0
            while (next_index := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_index])
                end = longest_match(forward_dfa, data, start)
                if self._is_long_enough(rule_index, data[start:end]):
                    yield start, rule_index, end

    def scan(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Return (kind, start, end) for the secrets in each text, with offsets in code points."""
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        matches_by_row = defaultdict(list)
        for start, rule_index, end in sorted(self._matches(BOUNDARY.join(texts))):
            row = offsets.searchsorted(start, "right") - 1
            matches_by_row[row].append(
                (self.rules[rule_index].kind, np.array([start, end]) - offsets[row])
            )
        spans = [[] for _ in texts]
        for row, matches in matches_by_row.items():
            continuation_offsets = np.flatnonzero(
                np.frombuffer(texts[row], np.uint8) & 0xC0 == 0x80
            )
            spans[row] = [
                (kind, *(span - continuation_offsets.searchsorted(span)).tolist())
                for kind, span in matches
            ]
        return spans


def with_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: the kind, start and end of each match, as 0-based, end-exclusive code point offsets.

    Each rule yields its non-overlapping leftmost-longest matches, and a match that is too short still
    consumes its input. Matches from different rules may overlap. Results are sorted by start offset,
    then by rule order. Null and empty texts have no matches, and long texts are not truncated. All rows
    are preserved, and duplicates get the same result. Empty input returns an empty DataFrame. An
    existing ``secrets`` column is overwritten.
    """
    return documents.withColumn(
        "secrets",
        map_texts(documents.sparkSession, text, SecretScanner(rules).scan, _SPANS_TYPE),
    )
