"""URL parsing helpers for matching crawl rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillslip.functions.text import extract_or_null, replace

_HOST_AND_TARGET_PATTERN = r"(?s)\A(?i:https?)://([^/?#]+)(.*)"
# Match valid percent-encoded UTF-8 byte sequences.
_CONTINUATION_BYTE_PATTERN = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTER_PATTERN = (
    f"%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE_PATTERN}"
    f"|%E(?:0%[AB]|[1-9ABCEF]%[89AB]|D%[89])[0-9A-F]{_CONTINUATION_BYTE_PATTERN}"
    f"|%F(?:0%[9AB]|[1-3]%[89AB]|4%8)[0-9A-F]{_CONTINUATION_BYTE_PATTERN}{_CONTINUATION_BYTE_PATTERN}"
)


def extract_host(url: Column) -> Column:
    """Return the unnormalized host, including any port, or null if the URL is not HTTP(S) or has no host."""
    return extract_or_null(url, _HOST_AND_TARGET_PATTERN, 1)


def target(url: Column) -> Column:
    """Return everything after the host (path, query and fragment), or ``/`` if that is empty."""
    return F.coalesce(extract_or_null(url, _HOST_AND_TARGET_PATTERN, 2), F.lit("/"))


def percent_decode(text: Column) -> Column:
    """Decode percent escapes once, leaving plus signs, malformed escapes and invalid UTF-8 sequences unchanged."""
    sanitized = F.regexp_replace(
        text, rf"(?i)\G((?:[^%]++|{_ESCAPED_CHARACTER_PATTERN})*+)%", "$1%25"
    )
    return F.when(
        text.contains("%"), F.url_decode(replace(sanitized, {"+": "%2B"}))
    ).otherwise(text)
