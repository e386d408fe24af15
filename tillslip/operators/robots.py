"""Evaluate which URLs a host's robots.txt allows a user agent to fetch. Undetermined URLs are blocked.

Each file is parsed within its row into a single ``policy`` struct, so a request joins to just one row
regardless of the number of rules.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillslip.functions import urls
from tillslip.functions.evaluation import with_materialized_column
from tillslip.functions.text import strip
from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize

ALLOWING_REASONS = ("no_file", "allow_rule", "no_rule")

_KNOWN_DIRECTIVES = ("user-agent", "allow", "disallow", "crawl-delay", "request-rate")
# These patterns expect normalized text, in which every line is empty or "name:value".
_GROUP = r"(?dm)(?:^user-agent:.*+\n)++(?:(?!user-agent:).++\n)*+"
_AGENT = r"(?dm)^user-agent:(.*)"
_DIRECTIVE = r"(?dm)^(?!user-agent:)."
_RULE = r"(?dm)^(?:allow|disallow):.*"


def _directive_value(line: Column) -> Column:
    return F.substr(line, F.instr(line, ":") + 1)


def _normalize_body(body: Column) -> Column:
    """Keep only empty lines and known directives, stripping comments and surrounding whitespace."""

    def normalize_line(line: Column) -> Column:
        content = F.substring_index(line, "#", 1)
        name = F.lower(strip(F.substring_index(content, ":", 1)))
        is_known = content.contains(":") & name.isin(*_KNOWN_DIRECTIVES)
        return F.when(line == "", "").when(
            is_known, F.concat(name, F.lit(":"), strip(_directive_value(content)))
        )

    return F.concat(
        F.array_join(F.transform(F.split(body, r"\r\n|\r|\n"), normalize_line), "\n"),
        F.lit("\n"),
    )


def _parse_rules(body: Column, user_agent: str) -> Column:
    """Parse ``path`` and ``allow`` from the first group matching the user agent, or else the first wildcard group."""

    def rank_group(group: Column, index: Column) -> Column:
        agents = F.regexp_extract_all(group, F.lit(_AGENT))
        is_wildcard = F.array_contains(agents, "*")
        matches_agent = is_wildcard | F.exists(
            agents, lambda name: F.lit(user_agent.lower()).contains(F.lower(name))
        )
        rank = F.struct(
            is_wildcard.alias("for_everyone"), index.alias("place"), group.alias("text")
        )
        return F.when(matches_agent & group.rlike(_DIRECTIVE), rank)

    def parse_rule(line: Column) -> Column:
        return F.struct(
            _directive_value(line).alias("path"),
            (line.startswith("allow") | (line == "disallow:")).alias("allow"),
        )

    selected_group = F.array_min(
        F.transform(
            F.regexp_extract_all(_normalize_body(body), F.lit(_GROUP), 0), rank_group
        )
    )["text"]
    return F.transform(
        F.regexp_extract_all(selected_group, F.lit(_RULE), 0), parse_rule
    )


def _successful_response_body() -> Column:
    return F.when(F.col("status").between(200, 299), F.col("body"))


def robots_rules(files: DataFrame, user_agent: str) -> DataFrame:
    """Return the rules in each fetched robots.txt that apply to the user agent, numbered in file order."""
    rules = files.select(
        "host",
        "run_date",
        F.posexplode(_parse_rules(_successful_response_body(), user_agent)).alias(
            "place", "rule"
        ),
    )
    return rules.select(
        "host",
        "run_date",
        (F.col("place") + 1).alias("rule_no"),
        "rule.path",
        "rule.allow",
    )


def _policies(files: DataFrame, user_agent: str) -> DataFrame:
    decoded_rules = F.transform(
        _parse_rules(_successful_response_body(), user_agent),
        lambda rule: rule.withField("path", urls.percent_decode(rule["path"])),
    )
    return files.select(
        "host",
        "run_date",
        F.struct("status", decoded_rules.alias("rules")).alias("policy"),
    )


def _with_host_and_target(df: DataFrame) -> DataFrame:
    parsed_df = df.withColumns(
        {
            "host": urls.extract_host(F.col("url")),
            "raw_target": urls.target(F.col("url")),
        }
    )
    return parsed_df.withColumn(
        "target", urls.percent_decode(F.col("raw_target"))
    ).drop("raw_target")


def _decision_reason(policy: Column) -> Column:
    """Return the reason ``target`` is allowed or blocked. The first rule with a matching path prefix applies."""
    status = policy["status"]
    allow = F.get(
        F.filter(
            policy["rules"], lambda rule: F.col("target").startswith(rule["path"])
        ),
        0,
    )["allow"]
    rule_reason = F.coalesce(
        F.get(F.lit(["disallow_rule", "allow_rule"]), allow.cast("int")),
        F.lit("no_rule"),
    )
    return (
        F.when(F.col("host").isNull(), "bad_url")
        .when(status.isin(401, 403), "forbidden")
        .when(status.between(400, 499), "no_file")
        .when(status.between(200, 299), rule_reason)
        .otherwise("unreachable")
    )


def apply_robots_rules(
    requests: DataFrame, files: DataFrame, user_agent: str
) -> DataFrame:
    """Add ``host``, ``reason`` and ``allowed`` to each request, using the robots.txt fetched for the same run."""
    joined_df = lookup_join(
        _with_host_and_target(requests),
        materialize(_policies(files, user_agent)),
        ["host", "run_date"],
        "left",
    )
    decisions = joined_df.withColumn("reason", _decision_reason(F.col("policy"))).drop(
        "policy", "target"
    )
    return decisions.withColumn("allowed", F.col("reason").isin(*ALLOWING_REASONS))


def decision_changes(
    requests: DataFrame, files: DataFrame, user_agent: str
) -> DataFrame:
    """Return requested URLs that became blocked or allowed between consecutive fetches of their host's robots.txt.

    Policies are compared first, so a URL is evaluated only for the runs in which its policy changed.
    """
    host_window = Window.partitionBy("host").orderBy("run_date")
    policy_history = _policies(files, user_agent).withColumns(
        {
            "previous_run_date": F.lag("run_date").over(host_window),
            "previous_policy": F.lag("policy").over(host_window),
        }
    )
    policy_changes = materialize(
        policy_history.filter(F.col("policy") != F.col("previous_policy"))
    )
    affected_urls = lookup_join(
        _with_host_and_target(requests.select("url").distinct()),
        policy_changes,
        ["host"],
    )
    decisions = with_materialized_column(
        affected_urls, "reason", _decision_reason(F.col("policy"))
    )
    is_allowed = F.col("reason").isin(*ALLOWING_REASONS)
    changed_df = decisions.filter(
        is_allowed != _decision_reason(F.col("previous_policy")).isin(*ALLOWING_REASONS)
    )
    return changed_df.select(
        "url",
        "run_date",
        "host",
        "previous_run_date",
        is_allowed.alias("allowed"),
        "reason",
    )
