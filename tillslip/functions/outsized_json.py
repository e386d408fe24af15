"""Fallback parser for JSON that exceeds Spark's limits: nesting depth over 1,000 or keys over 50,000 characters.

The input must already be tagged by ``strict_json``, so it contains no unquoted numbers. A fold over
the tokens validates the grammar and records the delimiters of the top-level array or object. This is
slow, so it runs only on input that Spark rejected and that is long enough to have exceeded a limit.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillslip.functions.evaluation import let

ANY_STRING_LENGTH = {"maxStringLen": str(2**31 - 1)}

_SHORTEST = 1990
_PLAIN = r'[^"\\\x00-\x1F]*+'
_TOKEN = rf'"{_PLAIN}(?:\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{{4}}){_PLAIN})*+"|true|false|null|[^ \t\r\n]'

# The grammar is a pushdown automaton with single-character states. Each transition maps the top state
# and a token's first character to the states that replace it on the stack.
_AFTER_VALUE = {"R": "D", "a": "c", "b": "c", "m": "e"}
_OPENED_BY = {'"': "", "t": "", "f": "", "n": "", "[": "a", "{": "o"}
_MOVES = {
    **{
        state + token: pushed + next_state
        for state, next_state in _AFTER_VALUE.items()
        for token, pushed in _OPENED_BY.items()
    },
    **{"a]": "", "c]": "", "c,": "b"},
    **{"o}": "", "e}": "", "e,": "k", 'o"': ":", 'k"': ":", "::": "m"},
}
_ROOT, _DONE = "R", "D"


def _find_top_level_delimiters(tokens: Column) -> Column:
    """Return the 1-based positions of the top-level opening, separator and closing tokens.

    The result is null unless the tokens form exactly one JSON value.
    """
    transitions = F.from_json(F.lit(json.dumps(_MOVES)), "map<string,string>")

    def consume_token(acc: Column, token: Column) -> Column:
        stack, position = acc["stack"], acc["place"] + 1
        # A lone quote or letter comes from a malformed string or keyword.
        first_char = F.when(~token.isin('"', "t", "f", "n"), token.substr(1, 1))
        next_stack = F.concat(
            transitions[F.concat(stack.substr(1, 1), first_char)],
            F.substr(stack, F.lit(2)),
        )
        is_delimiter = (stack == _ROOT) | (
            (F.octet_length(stack) == 2) & token.isin(*"]},:")
        )
        delimiters = F.when(
            is_delimiter, F.array_append(acc["cuts"], position)
        ).otherwise(acc["cuts"])
        return F.struct(
            next_stack.alias("stack"), position.alias("place"), delimiters.alias("cuts")
        )

    initial_state = F.struct(F.lit(_ROOT), F.lit(0), F.array()).cast(
        "struct<stack string, place int, cuts array<int>>"
    )
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda acc: F.when(acc["stack"] == _DONE, acc["cuts"]),
    )


def _parse_if_oversized(
    text: Column, parse_tokens: Callable[[Column], Column]
) -> Column:
    return F.when(
        F.octet_length(text) >= _SHORTEST,
        let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), parse_tokens),
    )


def _decode_value(part: Column) -> Column:
    decoded = F.from_json(
        F.concat(F.lit("["), part, F.lit("]")), "array<string>", ANY_STRING_LENGTH
    )[0]
    return F.when(part.startswith('"'), decoded).when(part != "null", part)


def _split_top_level(tokens: Column) -> Column:
    """Return an array's elements, or an object's alternating keys and values."""

    def split_at(delimiters: Column) -> Column:
        ends = F.slice(
            delimiters, 2, F.when(F.size(tokens) > 2, F.size(delimiters)).otherwise(0)
        )
        return F.transform(
            ends,
            lambda end, i: F.array_join(
                F.slice(tokens, delimiters[i] + 1, end - delimiters[i] - 1), ""
            ),
        )

    return F.transform(let(_find_top_level_delimiters(tokens), split_at), _decode_value)


def is_valid(text: Column) -> Column:
    return _parse_if_oversized(text, _find_top_level_delimiters).isNotNull()


def parse_array(text: Column) -> Column:
    """Parse an oversized JSON array into its elements. Return null if it is invalid or below the size threshold."""
    return _parse_if_oversized(text, _split_top_level)


def members(text: Column) -> Column:
    """Parse an oversized JSON object into a map. Return null for any other input.

    Duplicate keys keep their first position and last value.
    """

    def to_map(parts: Column) -> Column:
        def build_deduplicated_map(keys: Column) -> Column:
            distinct_keys = F.array_distinct(keys)
            positions_from_end = F.transform(
                distinct_keys, lambda key: F.array_position(F.reverse(keys), key)
            )
            return F.map_from_arrays(
                distinct_keys,
                F.transform(
                    positions_from_end, lambda pos: parts[F.size(parts) + 1 - 2 * pos]
                ),
            )

        return let(F.filter(parts, lambda _, i: i % 2 == 0), build_deduplicated_map)

    return _parse_if_oversized(
        text,
        lambda tokens: F.when(
            F.get(tokens, 0) == "{", let(_split_top_level(tokens), to_map)
        ),
    )
