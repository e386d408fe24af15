"""All keys, tokens and passwords in these tests are fake."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import create_text_df
from tests.samples import collect_sorted_rows
from tillslip.llm import automaton, queries
from tillslip.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    SecretScanner,
    with_secrets,
)

# Plain regex equivalent of each base rule: (pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = (
    *(
        "token",
        "Secret",
        "PASSWD",
        "api_key",
        "apikey",
        "ſecret",
        "to\u212aen",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "🍞",
    ),
    *(
        "AKIA",
        "MADEUP01",
        "0123456789ab",
        "abc",
        "g",
        "-",
        ".",
        "eyJ",
        ".eyJ",
        "Bearer ",
        "://",
        "@",
        "ghp_",
        "xoxb-",
    ),
    *("-----BEGIN ", "PRIVATE KEY-----"),
)


def reference_spans(text: str, rules: dict) -> list[tuple[str, int, int]]:
    matches = (
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return sorted(matches, key=lambda span: span[1])


def test_secret_findings_match_per_rule_regex_search(corpus):
    documents = collect_sorted_rows(
        queries.read_table(*corpus, "documents"), "doc_id", "text"
    )
    findings = collect_sorted_rows(queries.secret_findings(*corpus))
    for (doc_id, text), row in zip(documents, findings, strict=True):
        spans = [
            ":".join(map(str, span))
            for span in reference_spans(text or "", REFERENCE_RULES)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert row[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row[5].split(","))


def test_scanner_matches_regex_on_dense_random_fragments(monkeypatch):
    monkeypatch.setattr(automaton, "_WINDOW_BYTES", 7777)
    rng = random.Random(1)
    scanner = SecretScanner(BASE_RULES + FORMAT_RULES)
    texts = [
        "".join(rng.choices(rng.sample(FRAGMENTS, 6), k=rng.randrange(150)))
        for _ in range(6000)
    ]
    format_rules = {
        kind: (pattern, "secret" if "<secret>" in pattern else 0, min_length)
        for kind, pattern, min_length in FORMAT_RULES
    }
    expected = [reference_spans(text, REFERENCE_RULES | format_rules) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        *REFERENCE_RULES,
        *format_rules,
    }
    assert scanner.scan([text.encode() for text in texts]) == expected


def test_returns_expected_spans_for_edge_cases(spark):
    texts = [
        "token=token:abcdef",
        "é🍞 TOKEN = '" + "0a" * 12,
        "token" + " " * 3000 + "=abcdef",
        "f" * 2_000_000,
        None,
        "",
    ]
    assert [
        [tuple(span.values()) for span in row[2]]
        for row in collect_sorted_rows(with_secrets(create_text_df(spark, texts)))
    ] == [
        [],
        [("assign", 3, 36), ("hex", 12, 36)],
        [("assign", 0, 3012)],
        [("hex", 0, 2_000_000)],
        [],
        [],
    ]


def test_matches_do_not_cross_text_boundaries():
    assert SecretScanner([SecretRule("any", "(?s)a.b")]).scan(
        [b"a", b"b", b"a\nb"]
    ) == [[], [], [("any", 0, 3)]]
    assert (
        SecretScanner([]).scan([b"a"]) == SecretScanner(BASE_RULES).scan([b""]) == [[]]
    )


def random_pattern(rng: random.Random, depth: int = 2) -> str:
    if not depth:
        return rng.choice(["a", "b", "c", "[ab]", "[^a]", "."])
    parts = [random_pattern(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    return f"({rng.choice(['', '|']).join(parts)}){rng.choice(['', '', '?', '*', '+', '{2}', '{0,2}', '{2,}'])}"


def test_random_patterns_return_leftmost_longest_matches():
    rng = random.Random(3)
    for _ in range(300):
        pattern = random_pattern(rng) + rng.choice("abc") + random_pattern(rng)
        texts, expected = ["".join(rng.choices("abc", k=9)) for _ in range(8)], []
        for text in texts:
            spans = []
            for start, end in (
                (start, end) for start in range(9) for end in range(9, start, -1)
            ):
                if start >= (spans[-1][2] if spans else 0) and re.fullmatch(
                    pattern, text[start:end]
                ):
                    spans.append(("any", start, end))
            expected.append(spans)
        assert (
            SecretScanner([SecretRule("any", pattern)]).scan(
                [text.encode() for text in texts]
            )
            == expected
        ), pattern


@pytest.mark.parametrize(
    "pattern, states", [(b"(a|b)*abb", 5), (b"a{2,3}|aa|aaa", 5), (b"(x+y?)+|x", 4)]
)
def test_automata_are_minimal(pattern, states):
    assert (
        len(
            automaton.compile_automaton(
                [re.compile(pattern)], anywhere=False
            ).transitions
        )
        == states
    )


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", "a*", "a+?", "(?=a)b"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])
