"""All WARC archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import utc_timestamp, create_df, collect_sorted_rows
from tillslip.llm import revisits, warc
from tillslip.llm.storage import list_files
from tillslip.sources.scratch import materialize

URL = "http://shop.example/"
PROFILES = "http://netpreserve.org/warc/1.0/revisit"


def build_warc_record(kind, name, minute, block, url=URL, **fields):
    warc_date = (
        None
        if minute is None
        else f"{utc_timestamp('2025-01-01') + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    fields = {
        "Type": kind,
        "Record_ID": name,
        "Target_URI": url,
        "Date": warc_date,
        **fields,
    }
    header = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n"
        for key, value in fields.items()
        if value is not None
    )
    return (
        f"WARC/1.0\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, minute, *headers, status=200, body=None, **fields):
    http_header = "\r\n".join(
        [f"HTTP/1.1 {status} Whatever", *headers, "", ""]
    ).encode()
    return build_warc_record(
        "response",
        name,
        minute,
        http_header + (str(name).encode() if body is None else body),
        **fields,
    )


def revisit(name, minute, *headers, profile="server-not-modified", **fields):
    block = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode()
        if headers
        else b""
    )
    return build_warc_record(
        "revisit", name, minute, block, Profile=f"{PROFILES}/{profile}", **fields
    )


def write_archives(spark, directory, *archives):
    for index, data in enumerate(archives):
        (directory / f"{index}.warc").write_bytes(data)
    return list_files(spark, str(directory))


def read(spark, directory, *archives):
    return warc.read_records(write_archives(spark, directory, *archives))


def test_plain_and_gzipped_records_round_trip(chopped, tmp_path):
    bodies = [b"", bytes(range(256)) * 30_000, b"\r\n\r\n" + response("nested", 0)]
    records = [
        response(f"r{index}", index, "X-Long: one", "\ttwo", body=body)
        for index, body in enumerate(bodies)
    ]
    records_df = read(
        chopped, tmp_path, b"".join(records), b"".join(map(gzip.compress, records))
    )
    headers = [{"name": "x-long", "value": "one two"}]
    expected = [
        (index, utc_timestamp(f"2025-01-01T00:0{index}"), 200, headers, body)
        for index, body in enumerate(bodies)
    ]
    rows = collect_sorted_rows(
        records_df, "path", "record_no", "warc_date", "status", "headers", "payload"
    )
    assert [row[1:] for row in rows] == expected * 2


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    valid = response("good", 0)
    invalid_length = response("odd", 1).replace(
        b"Content-Length: ", b"Content-Length: -"
    )
    archives = [
        b"junk\nmore junk\n" + valid + invalid_length + valid + valid[:-8],
        gzip.compress(valid) + gzip.compress(valid)[:30],
    ]
    warc_types = [
        warc_type
        for *_, warc_type in collect_sorted_rows(
            read(spark, tmp_path, *archives), "path", "record_no", "warc_type"
        )
    ]
    assert warc_types == [
        "damaged",
        "response",
        "damaged",
        "response",
        "damaged",
        "response",
        "damaged",
    ]


def test_reads_records_after_corrupt_gzip_member(spark, tmp_path):
    first, corrupt, last = (
        gzip.compress(response(name, 0)) for name in ("first", "broken", "last")
    )
    records_df = read(
        spark,
        tmp_path,
        first + b"\0\0" + corrupt[:40] + b"\xff" * 9 + corrupt[49:] + last,
    )
    expected = [(0, "response", "first"), (1, "damaged", None), (2, "response", "last")]
    assert (
        collect_sorted_rows(records_df, "record_no", "warc_type", "record_id")
        == expected
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_large_file_in_splits_of_requested_size(chopped, tmp_path, pack):
    rng = random.Random(3)
    bodies = [rng.randbytes(rng.randrange(600)) for _ in range(400)]
    data = b"".join(
        pack(response(index, 0, body=body)) for index, body in enumerate(bodies)
    )
    files_df = write_archives(chopped, tmp_path, data)
    starts = [
        start
        for start, in collect_sorted_rows(
            warc.compute_splits(files_df, 10_000), "start"
        )
    ]
    assert len(starts) >= len(data) // 10_000
    assert all(0 <= start - 10_000 * index < 1000 for index, start in enumerate(starts))
    assert collect_sorted_rows(
        warc.read_records(files_df, 10_000), "record_no", "payload"
    ) == list(enumerate(bodies))


@pytest.mark.parametrize("split_bytes", [97, 1000, 7001])
def test_split_reads_ignore_records_embedded_in_payloads(
    chopped, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    inner = response("inner", 0)
    bodies = [
        b"",
        b"\r\n" + inner * 9,
        gzip.compress(inner) * 9,
        inner.replace(b"Length: ", b"Length: 9"),
    ]
    records = [response(index, 0, body=rng.choice(bodies)) for index in range(40)]
    records.insert(25, b"junk\n" * 50)
    plain = b"".join(records)
    members = [gzip.compress(data, compresslevel=0) for data in records]
    block_gzipped = b"".join(
        gzip.compress(plain[offset : offset + 333])
        for offset in range(0, len(plain), 333)
    )
    corrupt = b"".join([*members[:9], members[9][:60], *members[10:]])
    files_df = write_archives(
        chopped,
        tmp_path,
        plain,
        b"".join(members),
        gzip.compress(plain),
        block_gzipped,
        corrupt,
    )

    records_df = warc.read_records(files_df, split_bytes)
    expected_ids = [*map(str, range(25)), None, *map(str, range(25, 40))]
    intact_df = records_df.filter(~F.col("path").endswith("4.warc"))
    assert [
        row[1:]
        for row in collect_sorted_rows(intact_df, "path", "record_no", "record_id")
    ] == list(enumerate(expected_ids)) * 4
    assert collect_sorted_rows(records_df) == collect_sorted_rows(
        warc.read_records(files_df)
    )


def test_tolerates_nulls_duplicates_and_wrong_lengths_in_file_listing(spark, tmp_path):
    path = (
        write_archives(spark, tmp_path, response("first", 0) + response("second", 1))
        .first()
        .path
    )
    for lengths in ([None], [0], [150, 150], [5000]):
        files_df = create_df(
            spark,
            [(None, 5), *((path, length) for length in lengths)],
            "path string, length bigint",
        )
        records_df = warc.read_records(
            files_df.withColumns({"start": F.lit("x"), "end": F.lit("x")}), 100
        )
        assert collect_sorted_rows(records_df, "record_no", "record_id") == [
            (0, "first"),
            (1, "second"),
        ]


def test_canonicalizes_urls(spark):
    cases = {
        "<HTTP://Shop.Example:80>": "http://shop.example/",
        "https://a.example:443/Path?b=2&utm_source=x&&a=1#top": "https://a.example/Path?a=1&b=2",
        "https://a.example:80?utm_medium=x": "https://a.example:80/",
        "no scheme": None,
        None: None,
    }
    urls_df = create_df(spark, zip(cases), "uri string")
    assert (
        dict(
            collect_sorted_rows(
                urls_df.withColumn("canonical", revisits.canonical_url(F.col("uri")))
            )
        )
        == cases
    )


@pytest.mark.parametrize("session", ["spark", "chopped"])
def test_revisit_resolution_outcomes(request, session, tmp_path):
    old_etag = 'ETag: "1"'
    new_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    responses = [
        response("first", 10, old_etag, last_modified),
        *[response("second", 20, new_etag, last_modified, Payload_Digest="sha1:AB")]
        * 2,
        response("rival", 20, old_etag),
        response("error", 25, new_etag, status=500),
        response("cut", 26, new_etag, Truncated="length"),
        response(None, 40, 'ETag: W/"3"'),
        response("undated", None, old_etag),
    ]
    expected = {
        revisit("a", 10, old_etag): ("no_earlier_response", None, None),
        revisit("b", 20, old_etag, url="HTTP://SHOP.example:80#x"): (
            "resolved",
            "first",
            b"first",
        ),
        revisit("c", 30, old_etag, last_modified): (
            "validator_mismatch",
            "second",
            None,
        ),
        revisit("d", 30, 'ETag: W/"2"'): ("resolved", "second", b"second"),
        revisit("e", 30, last_modified): ("resolved", "second", b"second"),
        revisit("f", 30, new_etag, Refers_To="first"): (
            "other_original",
            "second",
            None,
        ),
        revisit("g", 30, Payload_Digest="SHA1:ab"): ("resolved", "second", b"second"),
        revisit("h", 30, Payload_Digest="md5:CD"): ("no_validator", "second", None),
        revisit("i", 50, 'ETag: "3"'): ("validator_mismatch", None, None),
        revisit("j", 50, 'ETag: W/"3"'): ("resolved", None, b"None"),
        revisit("k", 50, new_etag, url=None): ("unusable", None, None),
        revisit("l", None, old_etag): ("unusable", None, None),
    }
    ignored = revisit("z", 30, new_etag, profile="identical-payload-digest")
    records_df = read(
        request.getfixturevalue(session),
        tmp_path,
        b"".join(expected),
        b"".join([*responses, ignored]),
    )
    conflicting_columns_df = records_df.withColumns(
        dict.fromkeys(
            ["canonical_url", "url", "id", "outcome", "original_id"], F.lit(1)
        )
    )
    actual = collect_sorted_rows(
        revisits.resolve_revisits(conflicting_columns_df),
        "record_id",
        "outcome",
        "original_id",
        "payload",
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_only_permitted_headers_are_updated(spark, tmp_path):
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 5",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "SET-COOKIE: c",
        "Set-Cookie: d",
        'ETag: "1"',
    ]
    records_df = read(
        spark,
        tmp_path,
        response("first", 0, *stored_headers)
        + revisit("again", 1, *revisit_headers) * 2,
    )
    expected_headers = [
        "content-length 5",
        "server old",
        "x-hop old",
        "set-cookie c",
        "set-cookie d",
        'etag "1"',
    ]
    resolved = revisits.resolve_revisits(records_df).collect()
    assert [[" ".join(field) for field in row.headers] for row in resolved] == [
        expected_headers
    ] * 2


def test_resolution_with_skewed_urls_matches_brute_force(chopped, tmp_path):
    rng = random.Random(1)
    visits = [
        (
            rng.randrange(500),
            f"{index:03}",
            URL + rng.choice("hhhab"),
            rng.random() < 0.05,
        )
        for index in range(600)
    ]
    archive = b"".join(
        (response if is_response else revisit)(name, minute, 'ETag: "1"', url=url)
        for minute, name, url, is_response in visits
    )

    def get_latest_payload(before_minute, target_url):
        earlier = [
            (minute, name)
            for minute, name, url, is_response in visits
            if is_response and url == target_url and minute < before_minute
        ]
        return max(earlier)[1].encode() if earlier else None

    expected = [
        (name, get_latest_payload(minute, url))
        for minute, name, url, is_response in visits
        if not is_response
    ]
    assert (
        collect_sorted_rows(
            revisits.resolve_revisits(read(chopped, tmp_path, archive)),
            "record_id",
            "payload",
        )
        == expected
    )


def test_payloads_are_never_broadcast(spark, tmp_path, capsys):
    records_df = read(
        spark,
        tmp_path,
        response("first", 0, body=bytes(30 << 20)) + revisit("again", 1),
    )
    spark.range(1 << 30).join(records_df, F.col("id") == F.col("record_no")).explain()
    assert "Broadcast" not in capsys.readouterr().out.partition("MapInArrow")[0]
    revisits.resolve_revisits(materialize(records_df)).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_empty_input_returns_no_revisits(spark, tmp_path):
    assert revisits.resolve_revisits(read(spark, tmp_path)).isEmpty()
