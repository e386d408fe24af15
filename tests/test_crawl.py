"""All hosts and robots.txt files in these tests are synthetic."""

from datetime import timedelta

import pytest

from tests.samples import DAY, utc_timestamp, create_df, collect_sorted_rows
from tillslip import schemas
from tillslip.operators.robots import apply_robots_rules, robots_rules
from tillslip.plans.crawl import plan_crawl

START = utc_timestamp("2025-04-02")


def create_requests_df(spark, *urls):
    return create_df(
        spark,
        [(request_id, DAY, url, START) for request_id, url in enumerate(urls)],
        schemas.CRAWL_REQUESTS,
    )


def create_robots_df(spark, body):
    return create_df(spark, [("shop.example", DAY, 200, body)], schemas.ROBOTS_FILES)


@pytest.mark.parametrize(
    "body, rules",
    [
        (
            "User-agent: *\nDisallow: /all\nUser-agent: SHELF\nAllow: /own # note",
            [("/own", True)],
        ),
        (
            "User-agent: other\nUser-agent: *\r\nDisallow:\rDisallow : /a",
            [("", True), ("/a", False)],
        ),
        (
            "User-agent: *\nDisallow: /a\n\nDisallow: /outside\nUser-agent: *\nDisallow: /second",
            [("/a", False)],
        ),
        (
            "User-agent: shelfbot\n\nUser-agent: *\n \n# note\nDisallow: /a",
            [("/a", False)],
        ),
        ("User-agent: shelfbot\nCrawl-delay: 9\nUser-agent: *\nDisallow: /", []),
        ("<html>Not here</html>", []),
    ],
)
def test_uses_first_matching_user_agent_group_with_wildcard_fallback(
    spark, body, rules
):
    actual = collect_sorted_rows(
        robots_rules(create_robots_df(spark, body), "shelfbot"),
        "rule_no",
        "path",
        "allow",
    )
    assert actual == [(rule_no, *rule) for rule_no, rule in enumerate(rules, start=1)]


def test_blocks_url_when_malformed_or_robots_file_is_forbidden_or_unreachable(spark):
    statuses = [200, 404, 403, 500, None]
    robots_df = create_df(
        spark,
        [(f"h{status}", DAY, status, None) for status in statuses],
        schemas.ROBOTS_FILES,
    )
    requests_df = create_requests_df(
        spark,
        *(f"https://h{status}" for status in statuses),
        "https://never.fetched",
        "h200/path",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            apply_robots_rules(requests_df, robots_df, "shelfbot"),
            "request_id",
            "allowed",
            "reason",
        )
    ] == [
        (True, "no_rule"),
        (True, "no_file"),
        (False, "forbidden"),
        *[(False, "unreachable")] * 3,
        (False, "bad_url"),
    ]


def test_blocked_requests_are_not_scheduled_and_rerun_overwrites_plan(spark, lake):
    requests_df = create_requests_df(
        spark, *(f"http://shop.example/{path}" for path in ("a", "%63art", "b"))
    )
    plan_crawl(
        lake,
        requests_df,
        create_robots_df(spark, "User-agent: mybot\nDisallow: /cart"),
        "MyBot",
        timedelta(seconds=5),
    )
    assert collect_sorted_rows(
        lake.crawl_plan.read(), "request_id", "wait_seconds"
    ) == [(0, 0), (2, 5)]
    assert collect_sorted_rows(lake.blocked_urls.read(), "request_id", "reason") == [
        (1, "disallow_rule")
    ]

    plan_crawl(lake, requests_df, create_robots_df(spark, ""), "MyBot")
    assert collect_sorted_rows(
        lake.crawl_plan.read(), "request_id", "wait_seconds"
    ) == [(0, 0), (1, 3), (2, 6)]
    assert lake.blocked_urls.read().isEmpty()


def test_non_utf8_percent_escapes_remain_distinct(spark):
    body = "User-agent: *\nAllow: /caf%E9\nAllow: /thé+%F0%9F%8D%9E%zz\nDisallow: /"
    paths = [
        "caf%E9",
        "%63af%E9/menu",
        "th%c3%a9+🍞%zz",
        "caf%E8",
        "caf\N{REPLACEMENT CHARACTER}",
        "caf%ED%A0%80",
    ]
    result_df = apply_robots_rules(
        create_requests_df(spark, *(f"http://shop.example/{path}" for path in paths)),
        create_robots_df(spark, body),
        "bot",
    )
    assert [
        allowed
        for _, allowed in collect_sorted_rows(result_df, "request_id", "allowed")
    ] == [True] * 3 + [False] * 3
