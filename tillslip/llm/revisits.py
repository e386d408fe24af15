"""Reconstruct the responses that a web archive recorded only as "not modified" revisits.

An as-of join finds the latest earlier full response for the same canonical URL. It uses only keys and
timestamps, and splits a hot URL's history into ranges. Payloads are shuffled once, in the final join to
the revisits. Validators and header updates follow HTTP caching (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.columns import null_to_empty
from tillslip.operators.ordering import with_preceding_max
from tillslip.operators.skew import broadcast_if_small, salted_join
from tillslip.sources.scratch import materialize

RESOLVED = "resolved"

# Headers that a "not modified" response cannot update: hop-by-hop headers and those describing the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_ORIGINAL_KEY = ["canonical_url", "original_date", "original_id"]


def canonical_url(uri: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Lowercases the scheme and host, and strips angle brackets, default ports, the fragment and tracking
    parameters. An empty path becomes ``/``, and the remaining query parameters are sorted.
    """
    url_pattern = r"\A\s*<?([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]+)([^?#>]*)\??([^#>]*)"
    origin, path, query = (
        F.regexp_extract(uri, url_pattern, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(
        F.lower(origin), r"\A(http://.*):80\z|\A(https://.*):443\z", "$1$2"
    )
    parameters = F.regexp_extract_all(
        query, F.lit(r"(?:\A|&)(?!utm_|gclid=|fbclid=)([^&]+)"), 1
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"\A(?=.)", "?"
    )
    return F.when(
        uri.rlike(url_pattern),
        F.concat(origin, F.regexp_replace(path, r"\A\z", "/"), query),
    )


def get_header(headers: str, name: str) -> Column:
    """Return the value of the last header with the given lowercase name."""
    return F.try_element_at(
        F.filter(headers, lambda field: field["name"] == name), F.lit(-1)
    )["value"]


def _validators_match() -> Column:
    """Check whether the revisit's validators match the original's, or return null if none can be compared.

    ETag takes precedence over Last-Modified, and a weak ETag never validates a strong one.
    """
    etag = get_header("headers", "etag")
    stored_etag = get_header("original_headers", "etag")
    etag_matches = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    return F.coalesce(
        etag_matches,
        get_header("headers", "last-modified")
        == get_header("original_headers", "last-modified"),
    )


def _resolution_outcome() -> Column:
    digest = F.lower("payload_digest")
    stored_digest = F.lower("original_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    refs_match = F.least(
        F.when(same_algorithm, digest == stored_digest),
        F.col("refers_to") == F.col("original_id"),
    )
    return (
        F.when(
            F.col("canonical_url").isNull() | F.col("warc_date").isNull(), "unusable"
        )
        .when(F.col("original_date").isNull(), "no_earlier_response")
        .when(~F.col("validated"), "validator_mismatch")
        .when(~refs_match, "other_original")
        .when(F.coalesce("validated", refs_match), RESOLVED)
        .otherwise("no_validator")
    )


def _merge_headers() -> Column:
    connection_fields = F.split(
        F.lower(null_to_empty(get_header("headers", "connection"))), r"\s*,\s*"
    )
    new_headers = F.coalesce("headers", F.slice("original_headers", 1, 0))
    updated_names = F.array_except(
        new_headers["name"], F.concat(F.lit(list(PROTECTED_HEADERS)), connection_fields)
    )

    def merge(names: Column) -> Column:
        unchanged = F.filter(
            "original_headers", lambda field: ~F.array_contains(names, field["name"])
        )
        return F.concat(
            unchanged,
            F.filter(new_headers, lambda field: F.array_contains(names, field["name"])),
        )

    return F.transform(F.array(updated_names), merge)[0]


def _with_latest_response(records: DataFrame, is_full: Column) -> DataFrame:
    """Return the not-modified revisits, each with the key of the latest earlier full response."""
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").rlike(
        r"/server-not-modified>?\z"
    )
    revisit_fields = (
        "record_id",
        "target_uri",
        "canonical_url",
        "warc_date",
        "refers_to",
        "payload_digest",
        "headers",
    )
    events = records.filter(is_full | is_revisit).select(
        null_to_empty("canonical_url").alias("url"),
        "warc_date",
        null_to_empty("record_id").alias("id"),
        (F.col("warc_type") == "response").alias("is_full"),
        F.when(is_revisit, F.struct(*revisit_fields)).alias("revisit"),
    )
    record_key = F.struct(
        F.col("warc_date").alias("original_date"), F.col("id").alias("original_id")
    )
    response_key = F.when(F.col("is_full"), record_key)
    as_of = with_preceding_max(
        materialize(events),
        ["url"],
        ["warc_date", "is_full", "id"],
        response_key,
        "latest",
    )
    return materialize(as_of.filter(~F.col("is_full")).select("revisit.*", "latest.*"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records`` (from ``warc.read_records``), with its ``outcome``.

    The candidate original, identified by ``original_id`` and ``original_date``, is the latest untruncated
    status 200 response strictly before the revisit. Ties go to the greatest id. The revisit is
    ``resolved`` if a validator, the payload digest or the record reference matches and none of them
    conflicts. It then gets the candidate's ``payload`` and the merged ``headers``. Otherwise both are
    null, and the outcome is ``unusable`` (no URL or date), ``no_earlier_response``,
    ``validator_mismatch``, ``other_original`` or ``no_validator``. There is no fallback to older responses.

    Payloads are never truncated. Responses are deduplicated, but duplicate revisits each produce a row.
    Empty input returns an empty DataFrame, and extra columns are ignored. The input is scanned twice.
    """
    records = records.withColumn("canonical_url", canonical_url(F.col("target_uri")))
    has_keys = F.col("canonical_url").isNotNull() & F.col("warc_date").isNotNull()
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("truncated").isNull()
        & has_keys
    )
    revisits = _with_latest_response(records, is_full)
    responses = records.filter(is_full).select(
        "canonical_url",
        F.col("warc_date").alias("original_date"),
        null_to_empty("record_id").alias("original_id"),
        F.col("payload_digest").alias("original_digest"),
        F.coalesce("headers", F.array()).alias("original_headers"),
        "payload",
    )
    lookup_keys = materialize(revisits.select(*_ORIGINAL_KEY).dropna().distinct())
    originals = responses.join(
        broadcast_if_small(lookup_keys), _ORIGINAL_KEY, "left_semi"
    ).dropDuplicates(_ORIGINAL_KEY)
    joined = salted_join(revisits, originals.hint("merge"), _ORIGINAL_KEY, "left")
    is_resolved = F.col("outcome") == RESOLVED
    return (
        joined.withColumn("validated", _validators_match())
        .withColumn("outcome", _resolution_outcome())
        .select(
            "record_id",
            "target_uri",
            "canonical_url",
            "warc_date",
            "outcome",
            F.nullif("original_id", F.lit("")).alias("original_id"),
            "original_date",
            F.when(is_resolved, _merge_headers()).alias("headers"),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )
