"""DuckDB SQL reference implementations of ``queries.crawling``."""

from tillslip.queries.json_sql import trimmed

_RULES_CTE = rf"""raw_lines as (
    select host, run_date, unnest(lines) as line, generate_subscripts(lines, 1) as line_no
    from (select *, string_split_regex(body, '\r\n|\r|\n') as lines from robots_files where status between 200 and 299)
),
known_lines as (
    select *, regexp_extract(line, '^([^:#]*):([^#]*)', ['name', 'value']) as part,
        lower({trimmed("part['name']")}) as name, {trimmed("part['value']")} as value
    from raw_lines where line = '' or name in ('user-agent', 'allow', 'disallow', 'crawl-delay', 'request-rate')
),
grouped as (
    select *, count(*) filter (starts) over (partition by host, run_date order by line_no) as group_no
    from (
        select *, line = '' or (name = 'user-agent'
            and lag(name, 1, '') over (partition by host, run_date order by line_no) <> 'user-agent') as starts
        from known_lines
    )
),
chosen as (
    select host, run_date, group_no, bool_or(name = 'user-agent' and value = '*') as for_everyone
    from grouped group by host, run_date, group_no
    having bool_or(name not in ('', 'user-agent'))
        and (for_everyone or bool_or(name = 'user-agent' and contains('shelfbot', lower(value))))
    qualify row_number() over (partition by host, run_date order by for_everyone, group_no) = 1
),
rules as (
    select host, run_date, row_number() over (partition by host, run_date order by line_no)::int as rule_no,
        value as path, name = 'allow' or value = '' as allow
    from grouped join chosen using (host, run_date, group_no) where name in ('allow', 'disallow')
)"""

_REQUESTS_CTE = """requests as (
    select *, regexp_extract(url, '(?s)^(?i:https?)://([^/?#]+)(.*)', ['host', 'target']) as part,
        nullif(part['host'], '') as host, if(part['target'] = '', '/', part['target']) as target
    from crawl_requests
)"""


def _decisions_cte(requests: str) -> str:
    return f"""decided as (
    select wanted.*, case when host is null then 'bad_url' when status in (401, 403) then 'forbidden'
        when status between 400 and 499 then 'no_file'
        when coalesce(status, 0) not between 200 and 299 then 'unreachable'
        else coalesce((
            select arg_min(if(allow, 'allow_rule', 'disallow_rule'), rule_no) from rules
            where rules.host = wanted.host and rules.run_date = wanted.run_date
                and starts_with(url_decode(target), url_decode(path))
        ), 'no_rule') end as reason
    from {requests} wanted left join robots_files using (host, run_date)
),
gated as (select *, reason in ('no_file', 'allow_rule', 'no_rule') as allowed from decided)"""


def _schedule_cte(requests: str) -> str:
    return f"""queue as (
    select *, row_number() over (partition by run_date, host order by requested_at, request_id) as slot from {requests}
),
paced as (
    select request_id, run_date, host, slot, requested_at, requested_at as planned_at from queue where slot = 1
    union all
    select queue.request_id, run_date, host, queue.slot, queue.requested_at,
        greatest(queue.requested_at, paced.planned_at + interval 3 seconds)
    from paced join queue using (run_date, host) where queue.slot = paced.slot + 1
),
schedule as (
    select request_id, run_date, host, slot, planned_at,
        (epoch_us(planned_at) - epoch_us(requested_at)) / 1e6 as wait_seconds
    from paced
)"""


ROBOTS_RULES = f"with {_RULES_CTE} select * from rules"

ROBOTS_DECISIONS = f"""
with {_RULES_CTE}, {_REQUESTS_CTE}, {_decisions_cte("requests")}
select request_id, host, allowed, reason from gated
"""

DECISION_CHANGES = f"""
with {_RULES_CTE}, {_REQUESTS_CTE},
exposed as (select distinct url, host, target, robots_files.run_date from requests join robots_files using (host)),
{_decisions_cte("exposed")}
select url, run_date, host, lag(run_date) over runs as previous_run_date, allowed, reason
from gated window runs as (partition by url order by run_date)
qualify allowed <> lag(allowed) over runs
"""

CRAWL_SCHEDULE = f"""
with recursive {_REQUESTS_CTE}, {_schedule_cte("requests where host is not null")}
select * from schedule
"""

CRAWL_PLAN = f"""
with recursive {_RULES_CTE}, {_REQUESTS_CTE}, {_decisions_cte("requests")}, {_schedule_cte("gated where allowed")}
select request_id, gated.run_date, gated.host, allowed, planned_at, wait_seconds
from gated left join schedule using (request_id)
"""
