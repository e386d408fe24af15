"""Allow or block URLs by pattern rules, using only built-in DataFrame functions.

A *token* is a run of ASCII letters and digits. Each rule is indexed by one token that every matching URL
must contain, choosing the least frequent in the input URLs. An equi-join on tokens finds each URL's
candidate rules, and only their regexes are evaluated, so a URL is checked against a few rules even if there
are millions. A rule with no whole token, such as ``*banner*``, is indexed in the same way by a *fragment*,
an n-gram of up to four literal characters. Only wildcard-only rules are evaluated against every URL.

A rule table has ``rule`` (its name), ``verdict``, ``priority``, ``regex`` and ``tokens``. ``site_rules`` and
``pattern_rules`` build these tables, which can be unioned. Regexes run against a URL's host, path and query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.columns import ascii_lower, null_to_empty, with_lookup_columns
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ANY_SUBDOMAIN_PATTERN = r"\A(?:[^/?]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"
# An alphanumeric run next to a wildcard may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Join key for rules with no literal characters. Added to every URL's tokens.
_CATCH_ALL_KEY = ""
# Prefix that distinguishes a fragment from a whole token with the same characters.
_FRAGMENT_MARKER = "*"
_FRAGMENT_LENGTHS = (4, 3, 2, 1)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def _extract_tokens(text: Column, pattern: str, group: int = 0) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(ascii_lower(text), F.lit(pattern), group)
    )


def _ngram_tokens(text: Column, length: int) -> Column:
    ngrams = _extract_tokens(text, rf"(?s)(?=([^*^]{{{length}}})).", 1)
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(_FRAGMENT_MARKER), ngram))


def _rule_tokens(normalized_pattern: Column) -> Column:
    """Return the keys every matching URL must have: the rule's whole tokens, or else its longest fragments."""
    candidates = [
        _extract_tokens(normalized_pattern, _WHOLE_TOKEN_PATTERN),
        *(_ngram_tokens(normalized_pattern, length) for length in _FRAGMENT_LENGTHS),
    ]
    return F.coalesce(
        *(F.when(F.size(tokens) > 0, tokens) for tokens in candidates),
        F.lit([_CATCH_ALL_KEY]),
    )


def _compile_rules(
    rules: DataFrame,
    name: Column,
    priority: int,
    regex: Column,
    normalized_pattern: Column,
) -> DataFrame:
    compiled = rules.select(
        name.alias("rule"),
        "verdict",
        F.lit(priority).alias("priority"),
        regex.alias("regex"),
        _rule_tokens(normalized_pattern).alias("tokens"),
    )
    return compiled.filter((F.col("rule") != "") & F.col("verdict").isNotNull())


def site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Build rules from rows of ``verdict``, ``host`` and ``path``, naming each by its host and path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null path
    is treated as empty, and rows without a host or a verdict are ignored.
    """
    host = ascii_lower(F.nullif("host", F.lit("")))
    path = null_to_empty("path")
    regex = F.concat(
        F.lit(_ANY_SUBDOMAIN_PATTERN),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    return _compile_rules(
        sites,
        F.concat(host, path),
        priority,
        regex,
        F.concat(host, F.lit("^"), path, F.lit("*")),
    )


def pattern_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Build rules from rows of ``verdict`` and ``pattern``. Patterns match anywhere in a URL, ignoring ASCII case.

    ``*`` matches any sequence of characters. ``^`` matches one character other than an ASCII letter or digit,
    or either end of the URL. A leading ``||`` anchors the pattern to the start of the host or one of its
    labels, and a trailing ``|`` anchors it to the end. Rows without a pattern or a verdict are ignored.
    """
    pattern = F.col("pattern")
    has_host_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")

    def to_regex(segment: Column) -> Column:
        return (
            F.when(segment == "*", ".*")
            .when(segment == "^", _SEPARATOR_PATTERN)
            .otherwise(_escape_regex(segment))
        )

    body_regex = F.array_join(
        F.transform(F.regexp_extract_all(body, F.lit(r"[*^]|[^*^]+"), 0), to_regex), ""
    )
    regex = F.concat_ws(
        "",
        F.lit("(?is)"),
        F.when(has_host_anchor, _ANY_SUBDOMAIN_PATTERN),
        body_regex,
        F.when(has_end_anchor, r"\z"),
    )
    normalized_pattern = F.concat_ws(
        "", F.when(~has_host_anchor, "*"), body, F.when(~has_end_anchor, "*")
    )
    return _compile_rules(patterns, pattern, priority, regex, normalized_pattern)


def _explode_url_tokens(
    addresses: DataFrame, fragment_lengths: Sequence[int]
) -> DataFrame:
    """Explode each address into one row per ``token``, dropping the address to avoid copying it to every row."""
    address = F.col("address")
    fragments = (_ngram_tokens(address, length) for length in fragment_lengths)
    tokens = F.concat(
        _extract_tokens(address, "[a-z0-9]+"), *fragments, F.lit([_CATCH_ALL_KEY])
    )
    return addresses.withColumn("token", F.explode(tokens)).drop("address")


def _materialize_index_entries(entries: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the materialized entries and their fragment lengths, the only lengths to extract from URLs."""
    length = F.when(
        F.col("token").startswith(_FRAGMENT_MARKER),
        F.length("token") - len(_FRAGMENT_MARKER),
    )
    materialized, metrics = materialize_with_metrics(
        entries, lengths=F.collect_set(length)
    )
    return materialized, metrics["lengths"]


def build_rule_index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` in the materialized ``addresses``."""
    rule_tokens = rules.select(
        "rule", "verdict", "priority", "regex", F.explode("tokens").alias("token")
    )
    entries, fragment_lengths = _materialize_index_entries(rule_tokens)
    frequencies = (
        _explode_url_tokens(addresses, fragment_lengths).groupBy("token").count()
    )
    rule_token_counts = frequencies.join(
        entries.select("token").distinct(), "token", "left_semi"
    )
    with_counts = lookup_join(
        entries, materialize(rule_token_counts), ["token"], "left", stored=True
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return with_counts.groupBy("rule", "verdict", "priority", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )


def find_candidate_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join each distinct ``address`` to the rules indexed by its tokens. No other rule can match it."""
    with_ids = materialize(
        addresses.select("address")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    index, fragment_lengths = _materialize_index_entries(
        build_rule_index(rules, with_ids)
    )
    candidates = lookup_join(
        _explode_url_tokens(with_ids, fragment_lengths), index, ["token"], stored=True
    )
    return candidates.join(with_ids.hint("merge"), "number").drop("number")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` with its ``priority``, and the ``verdict``.

    The host follows the first ``://``, has its ASCII letters lowercased and retains any port. A URL that is
    null or has no ``://`` has an empty host and path. Matching rules are ranked by highest priority, then
    longest name, then block over allow, then name descending. If no rule matches or ``rules`` is empty,
    the rule is null and the verdict is ``default``.

    URLs are never truncated, and duplicate URLs are evaluated once. All input rows are preserved, empty
    input returns no rows, and existing columns with the same names as the output columns are overwritten.
    """
    host, path, query = (
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    address = F.concat(ascii_lower(host), path, query)
    candidates = find_candidate_rules(rules, pages.select(address.alias("address")))
    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    matches = candidates.filter(F.regexp_like("address", "regex")).groupBy(
        F.col("address").alias("key")
    )
    best_matches = matches.agg(F.max(precedence).alias("best")).select(
        "key", "best.rule", "best.priority", "best.verdict"
    )

    def build_output_columns(best_match: Column) -> dict[str, Column]:
        verdict = F.coalesce(best_match["verdict"], F.lit(default))
        rule_columns = {
            "rule": best_match["rule"],
            "priority": best_match["priority"],
            "verdict": verdict,
        }
        return {"host": ascii_lower(host), "path": path, **rule_columns}

    return with_lookup_columns(
        pages, address, materialize(best_matches), build_output_columns
    )
