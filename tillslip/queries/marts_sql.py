"""DuckDB SQL equivalents of the queries in ``queries.marts``, plus shared SQL fragments."""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for a ratio of integers, rounded half away from zero. Avoids DuckDB's floating-point division."""
    unscaled = f"sign({numerator}) * ((2 * abs({numerator})::hugeint * {10**scale} + {denominator}) // (2 * {denominator}))"
    return f"(({unscaled})::decimal(28,0) * {10**-scale:.{scale}f})"


def cents_mean(amount: str, result_type: str = "decimal(10,2)") -> str:
    return f"{rounded_ratio(f'sum({amount}) * 100', f'(100 * count({amount}))', 2)}::{result_type}"


STAGED = """staged as (
    select *, coalesce(discounted_price_rand, price_rand) as effective_price_rand,
        (observed_at at time zone 'UTC')::date as price_date
    from product_price where product_name is not null and price_rand is not null
)"""

OFFERS = f"""{STAGED},
offers as (
    select * from staged
    qualify row_number() over (partition by product_name, vendor order by observed_at desc, id desc) = 1
),
compared as (
    select *, min(effective_price_rand) over (partition by product_name) as cheapest_price_rand,
        (effective_price_rand - cheapest_price_rand)::decimal(11,2) as premium_over_cheapest_rand
    from offers
)"""

TREND_FIGURES = f"""count(*) as observation_count, {cents_mean("effective_price_rand")} as avg_effective_price_rand,
    min(effective_price_rand) as min_effective_price_rand, max(effective_price_rand) as max_effective_price_rand"""

STAGED_PRICES = f"""
with {STAGED}
select id, vendor, product_name, price_rand, discounted_price_rand, original_price_rand, effective_price_rand,
    schema_drift_fields, observed_at, ingested_at
from staged
"""

LATEST_PRICES = f"""
with {OFFERS}
select product_name, vendor, observed_at, id, effective_price_rand, discounted_price_rand is not null as is_discounted
from offers
"""

PRICE_COMPARISON = f"""
with {OFFERS}
select product_name, vendor, effective_price_rand, cheapest_price_rand, premium_over_cheapest_rand, observed_at
from compared
"""

VENDOR_POSITION = f"""
with {OFFERS},
vendors as (
    select vendor, count(*) as listed, count(*) filter (premium_over_cheapest_rand = 0) as wins,
        {cents_mean("premium_over_cheapest_rand", "decimal(11,2)")} as avg_premium_over_cheapest_rand,
        max(premium_over_cheapest_rand) as max_premium_over_cheapest_rand, count(discounted_price_rand) as discounted
    from compared group by vendor
)
select vendor, listed as products_listed, wins as times_as_cheapest,
    {rounded_ratio("wins", "(select sum(wins) from vendors)", 3)}::decimal(4,3) as cheapest_win_share,
    avg_premium_over_cheapest_rand, max_premium_over_cheapest_rand, discounted as products_discounted,
    {rounded_ratio("discounted", "listed", 3)}::decimal(4,3) as discounted_share
from vendors
"""

DISCOUNT_DEPTH = f"""
with {OFFERS}
select vendor, count(*) as products_listed, count(discount) as products_discounted,
    {rounded_ratio("count(discount)", "count(*)", 3)}::decimal(4,3) as discounted_share,
    {cents_mean("discount", "decimal(11,2)")} as avg_discount_rand, max(discount) as max_discount_rand
from (select vendor, price_rand - discounted_price_rand as discount from offers)
group by vendor
"""

PRICE_TREND = f"""
with {STAGED}
select vendor || '|' || price_date as trend_key, price_date, vendor, {TREND_FIGURES},
    max(ingested_at) as last_ingested_at
from staged group by vendor, price_date
"""

TREND_WITH_LAST_BUILD = f"""
select *, case when last_ingested_at < timestamptz '2025-03-01 00:00:00+00' then 1
    when last_ingested_at < timestamptz '2025-03-16 00:00:00+00' then 2 else 3 end as build_no
from ({PRICE_TREND})
"""

AFFECTED_TREND_GROUPS = f"""
with {STAGED},
marked as (
    select *, coalesce(max(ingested_at) filter (ingested_at < timestamptz '2025-03-16 00:00:00+00') over (),
        timestamptz '1900-01-01 00:00:00+00') as watermark
    from staged
)
select vendor, price_date, count(*) filter (ingested_at > watermark) as new_rows, count(*) as total_rows,
    if(new_rows = total_rows, 'insert', 'replace') as action, watermark
from marked group by vendor, price_date, watermark having new_rows > 0
"""

DRIFT_SUMMARY = "select * exclude (id) from schema_drift_log"

# In a correct build, only the checks for unknown vendors and invalid drift log kinds or types can fail.
GOLD_BUILD_REPORT = f"""
with {STAGED},
prices as (select *, vendor in (select vendor from vendor_connectors) as listed from staged),
events as (
    select vendor in (select vendor from vendor_connectors) as listed, kind in ('new_field', 'type_change') as known,
        not known or (new_type is not null and (kind = 'new_field' or old_type is not null)) as typed
    from schema_drift_log
),
attempts(attempt) as (values (1), (2)),
sizes as (
    select attempt, count(*) filter (not listed) > 0 as failed, count(id) as staged_rows,
        count(distinct (product_name, vendor)) filter (id is not null) as offers,
        count(distinct (vendor, price_date)) filter (id is not null) as days, count(distinct vendor) as vendors
    from attempts left join prices on attempt = 1 or listed group by attempt
),
built(attempt, model, row_count, failed_tests) as (
    select attempt, 'stg_product_price', staged_rows, failed::bigint from sizes
    union all
    select attempt, unnest(['price_comparison', 'price_trend', 'vendor_position']),
        unnest(if(failed, [], [offers, days, vendors])), if(failed, null, 0)
    from sizes
    union all
    select attempt, 'drift_summary', count(listed),
        coalesce(bool_or(not listed)::int + bool_or(not known)::int + bool_or(not typed)::int, 0)
    from attempts left join events on attempt = 1 or (listed and known and typed) group by attempt
)
select attempt, model,
    case when failed_tests = 0 then 'pass' when failed_tests > 0 then 'fail' else 'skipped' end as status,
    row_count, failed_tests
from built
"""

CURRENT_PRICES = f"""
with {STAGED}
select product_name, vendor, id, effective_price_rand, discounted_price_rand is not null as is_discounted, observed_at,
    min(observed_at) over offer as first_observed_at, count(*) over offer as observations
from staged
window offer as (partition by product_name, vendor)
qualify row_number() over (partition by product_name, vendor order by observed_at desc, id desc) = 1
"""

CLOSES = f"""{STAGED},
closes as (
    select *, row_number() over (partition by vendor, product_name order by price_date) as close_no
    from (
        select * from staged
        qualify row_number() over (partition by vendor, product_name, price_date order by observed_at desc, id desc) = 1
    )
)"""

PRICE_INTERVALS = f"""
with {CLOSES},
islands as (
    select *,
        close_no - rank() over (partition by vendor, product_name, effective_price_rand order by price_date) as island
    from closes
),
runs as (
    select vendor, product_name, min(price_date) as valid_from, effective_price_rand, count(*) as days_seen
    from islands group by vendor, product_name, effective_price_rand, island
)
select vendor, product_name, valid_from,
    lead(valid_from) over (partition by vendor, product_name order by valid_from) as valid_to,
    effective_price_rand, days_seen, valid_to is null as is_current
from runs
"""


def over(query: str, relation: str) -> str:
    """Wrap ``query`` in a subquery that reads from ``relation`` in place of ``product_price``."""
    return f"(with product_price as (from {relation}) from ({query}))"


def _release_totals(release_no: int, cutoff: str) -> str:
    prices = f"(from main.product_price where ingested_at < timestamptz '{cutoff}')"
    return f"""
select {release_no} as release_no, unnest(['name', 'files']) as read_by, table_name, vendor, count(*) as row_count,
    sum(amount)::decimal(28,2) as amount_rand
from (
    select 'gold_price_comparison', vendor, premium_over_cheapest_rand from {over(PRICE_COMPARISON, prices)}
    union all select 'gold_vendor_position', vendor, avg_premium_over_cheapest_rand from {over(VENDOR_POSITION, prices)}
    union all select 'gold_price_trend', vendor, avg_effective_price_rand from {over(PRICE_TREND, prices)}
    union all select 'gold_schema_drift_summary', vendor, null
    from schema_drift_log where detected_at < timestamptz '{cutoff}'
) marts(table_name, vendor, amount) group by table_name, vendor
"""


RELEASE_TOTALS = f"{_release_totals(1, '2025-03-16 00:00:00+00')} union all {_release_totals(2, 'infinity')}"
