"""String helpers that handle all Unicode whitespace, not just the ASCII space."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"


def is_blank(text: Column) -> Column:
    return ~text.rlike(NOT_SPACE)


def strip(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def words(text: Column) -> Column:
    """Split text on whitespace into a sorted array of distinct lowercase words."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"{NOT_SPACE}+"), 0))
    )


def extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null instead of an empty string, which would be slow to cast."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def replace(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return replace(text, {"\r": " ", "\n": " "})
