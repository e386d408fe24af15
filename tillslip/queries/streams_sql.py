"""DuckDB SQL equivalents of the queries in ``queries.streams``. The streaming marts match those in ``marts_sql``."""

from tillslip.queries.ingestion_sql import HARMONIZED_RECORDS
from tillslip.queries.json_sql import (
    BRONZE_RECORDS,
    FEED_RECORDS,
    FIELDS,
    POSITION,
    drift_events,
    harmonized,
)
from tillslip.queries.marts_sql import STAGED

FIRST_FETCHES = """
select * from vendor_feed where payload is not null
qualify fetched_at = min(fetched_at) over (partition by vendor, run_date, payload)
"""

FEED_QUALITY = f"""
with {FEED_RECORDS}, {FIELDS}, {harmonized()},
windowed as (
    select feed.vendor, to_timestamp((floor(epoch(fetched_at) / 21600) - unnest(range(4))) * 21600) as window_start,
        line_no is not null as is_record, product_name, price_rand
    from vendor_feed feed left join harmonized on line_no = record_id
)
select vendor, window_start, count(*) as feed_rows, count(*) filter (not is_record) as bad_payloads,
    count(*) filter (is_record and product_name is null) as no_name,
    count(*) filter (is_record and price_rand is null) as no_price,
    count(*) filter (product_name is not null and price_rand is not null) / count(*) as usable_share
from windowed group by vendor, window_start
"""

SILVER_FROM_BRONZE = f"""
select * exclude (extras) from ({HARMONIZED_RECORDS})
where coalesce(length(product_name), 0) <= 200 and length(vendor) <= 50
"""

DRIFT_IN_ARRIVAL_ORDER = f"""
with {BRONZE_RECORDS}, {FIELDS}, {drift_events("file_name, dt, line_no")}
select {POSITION}, field, kind, old_type, new_type from events
"""

TAGGED_SILVER = f"""
with {BRONZE_RECORDS}, {FIELDS}, {harmonized()}, {drift_events("file_name, dt, line_no")}
select {POSITION}, product_name, price_rand, discounted_price_rand, original_price_rand,
    coalesce(drift_fields, []) as schema_drift_fields, len(schema_drift_fields) as logged_events, observed_at
from harmonized left join drifted using ({POSITION}) where fits
"""

LOAD_GAPS = """
with silences as (
    select vendor, ingested_at as silent_from,
        lead(ingested_at) over (partition by vendor order by ingested_at) as resumed_at,
        epoch_us(coalesce(resumed_at, max(ingested_at) over ())) - epoch_us(ingested_at) as micros
    from (select distinct vendor, ingested_at from product_price)
)
select vendor, silent_from, resumed_at, micros // 1000000 as silent_seconds,
    if(micros > 48 * 3.6e9, 'error', 'warn') as severity
from silences where micros > 24 * 3.6e9
"""

PRICE_DROPS = f"""
with {STAGED},
became_current as (
    select * from staged where effective_price_rand > 0
    qualify observed_at = max(observed_at) over (partition by product_name, vendor order by ingested_at, id)
)
select id, vendor, product_name, observed_at, lag(id) over arrivals as previous_id,
    lag(effective_price_rand) over arrivals as old_price_rand, effective_price_rand as new_price_rand
from became_current window arrivals as (partition by product_name, vendor order by ingested_at, id)
qualify new_price_rand <= 0.8 * old_price_rand
"""
