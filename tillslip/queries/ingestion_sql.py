"""DuckDB SQL equivalents of the queries in ``queries.ingestion``."""

from tillslip.queries.json_sql import (
    BRONZE_RECORDS,
    EXTRAS,
    FEED_RECORDS,
    FIELDS,
    POSITION,
    drift_events,
    harmonized,
    is_blank,
    members,
)
from tillslip.queries.marts_sql import TREND_FIGURES

LANDED_COUNTS = f"""
with {FEED_RECORDS}, {FIELDS}
select feed.vendor, run_date as dt, fetched_at as scraped_at, count(distinct records.line_no) as landed,
    count(distinct record_id) - landed as quarantined, count(field) as fields,
    count(*) filter (value_type = 'float') as float_fields, count(*) filter (value_type = 'NoneType') as null_fields
from vendor_feed feed
left join records on records.line_no = record_id
left join fields on fields.line_no = record_id
group by feed.vendor, run_date, fetched_at
"""

LINES_AS_READ = rf"""
with bronze_lines as (select * replace (regexp_replace(line, '[\r\n]', ' ', 'g') as line) from main.bronze_lines),
{BRONZE_RECORDS}
select vendor, dt, row_number() over (partition by vendor, dt order by file_name, line_no) as seq,
    case when envelope is null then 'bad_json' when payload is null then 'no_payload' else 'ok' end as status,
    if(status = 'ok', try_cast(
        regexp_extract(envelope ->> '$.scraped_at', '^\d+-\d\d-\d\d[T ][0-9:.]+(Z|[+-][0-9:]+)$') as timestamptz
    ), null) as scraped_at,
    list_transform({members("payload")}, lambda member: member.field) as fields
from parsed left join records using ({POSITION})
where not {is_blank("line")}
"""

HARMONIZED_RECORDS = f"""
with {BRONZE_RECORDS}, {FIELDS}, {harmonized()}, {EXTRAS},
kept as (
    select {POSITION}, json_group_object(extra_key, extra_value)::varchar as object,
        list(extra_key order by extra_key) as keys
    from extras group by {POSITION}
)
select {POSITION}, product_name, price_rand, discounted_price_rand, original_price_rand,
    coalesce(object, '{{}}') as extras, coalesce(keys, []) as extra_keys, observed_at
from harmonized left join kept using ({POSITION})
"""

PRICE_READINGS = f"""
with {BRONZE_RECORDS}, {FIELDS}
select {POSITION}, field, canonical_field, value_type as raw_type, try_cast(number as decimal(10,2)) as price,
    case when value_type = 'NoneType' then 'null' when number is null then 'unreadable'
        when price is null then 'too_wide' else 'ok' end as outcome
from fields join (select vendor, raw_field as field, canonical_field from field_map) using (vendor, field)
where canonical_field in ('price_rand', 'discounted_price_rand', 'original_price_rand')
"""

EXTRAS_FIELDS = f"""
with {BRONZE_RECORDS}, {FIELDS}, {EXTRAS}
select {POSITION}, extra_key, folded, extra_type as value_type,
    if(extra_type in ('str', 'bool'), text, null) as text_value,
    if(extra_type in ('int', 'float'), number, null)::double as number_value
from extras
"""

LOAD_COUNTS = f"""
with {BRONZE_RECORDS}, {FIELDS}, {harmonized()}, {drift_events()},
facts(vendor, fact, price_rand) as (
    select vendor, if(fits, 'appended', 'rejected'), price_rand from harmonized
    union all select vendor, 'old row', null from product_price
    union all select vendor, 'new event', null from events
    union all select vendor, 'old event', null from schema_drift_log
    union all select vendor, 'line', null from bronze_lines
)
select vendor, count(*) filter (fact = 'appended') as appended, count(*) filter (fact = 'rejected') as rejected,
    coalesce(sum(price_rand) filter (fact = 'appended'), 0)::decimal(28,2) as appended_price_sum,
    count(*) filter (fact in ('appended', 'old row')) as silver_rows, silver_rows as distinct_ids,
    count(*) filter (fact = 'new event') as drift_appended, count(*) filter (fact like '%event') as drift_rows
from facts group by vendor
"""

SILVER_FROM_FEED = f"""
with {FEED_RECORDS}, {FIELDS}, {harmonized()}, {drift_events()}
select line_no as record_id, vendor, product_name, price_rand, discounted_price_rand, original_price_rand,
    coalesce(drift_fields, []) as schema_drift_fields, observed_at
from harmonized left join drifted using ({POSITION})
where fits
"""

DAILY_COUNTS = f"""
with {FEED_RECORDS}, {FIELDS}, {harmonized()}, {drift_events()}
select feed.vendor, run_date, count(fits) as bronze_records, count(*) filter (fits) as silver_rows,
    count(*) - silver_rows as quarantined, coalesce(sum(len(drift_fields)), 0)::bigint as drift_events
from vendor_feed feed
left join harmonized on harmonized.line_no = record_id
left join drifted on drifted.line_no = record_id
group by feed.vendor, run_date
"""

_IN_RANGE = "dt between date '2025-03-27' and date '2025-04-18'"

BACKFILL_COUNTS = f"""
with {BRONZE_RECORDS}, {FIELDS}, {harmonized()}, {drift_events(condition=_IN_RANGE)}
select vendor, observed_at, count(*) filter (fits) as silver_rows, count(*) filter (not fits) as quarantined,
    count(price_rand) filter (fits) as priced_rows,
    coalesce(sum(price_rand) filter (fits), 0)::decimal(28,2) as price_sum,
    coalesce(sum(len(drift_fields)), 0)::bigint as drift_events
from harmonized left join drifted using ({POSITION})
where {_IN_RANGE}
group by vendor, observed_at
"""

_OBSERVATION = "vendor, product_name, price_rand, discounted_price_rand, observed_at"
_COMBINED_STAGED = f"""staged as (
    select *, coalesce(discounted_price_rand, price_rand) as effective_price_rand
    from (
        select {_OBSERVATION}, id, false as is_new from product_price
        union all select {_OBSERVATION}, line_no, true from harmonized where fits
    ) where product_name is not null and price_rand is not null
)"""

TREND_AFTER_BACKFILL = f"""
with {BRONZE_RECORDS}, {FIELDS}, {harmonized()}, {_COMBINED_STAGED}
select vendor, (observed_at at time zone 'UTC')::date as price_date, {TREND_FIGURES},
    case when bool_and(is_new) then 'inserted' when bool_or(is_new) then 'replaced' else 'kept' end as change
from staged group by vendor, price_date
"""

COMPARISON_AFTER_FEED = f"""
with {FEED_RECORDS}, {FIELDS}, {harmonized()}, {_COMBINED_STAGED},
offers as (
    select * from staged
    qualify row_number() over (partition by product_name, vendor order by observed_at desc, is_new desc, id desc) = 1
)
select product_name, vendor, effective_price_rand,
    min(effective_price_rand) over (partition by product_name) as cheapest_price_rand,
    effective_price_rand - cheapest_price_rand as premium_over_cheapest_rand, observed_at, is_new as from_feed
from offers
"""

WAREHOUSE_COUNTS = """
with candidates(table_name, vendor, price_rand, fits) as (
    select 'product_price', vendor, price_rand, length(vendor) <= 50 and coalesce(length(product_name), 0) <= 200
        and not contains(concat(vendor, product_name, extras), chr(0))
    from product_price
    union all
    select 'schema_drift_log', vendor, null, length(vendor) <= 50 and length(field) <= 100
        and greatest(length(kind), length(old_type), length(new_type)) <= 20
        and not contains(concat(vendor, field, kind, old_type, new_type), chr(0))
    from schema_drift_log
)
select table_name, vendor, count(*) filter (fits) as published, published as generated_ids,
    coalesce(sum(price_rand) filter (fits), 0)::decimal(28,2) as price_sum, count(*) filter (not fits) as rejected
from candidates group by table_name, vendor
"""
