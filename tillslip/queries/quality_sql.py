"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from tillslip.queries import marts_sql
from tillslip.queries.json_sql import (
    BRONZE_RECORDS,
    FIELDS,
    POSITION,
    extras_member,
    harmonized,
    is_blank,
)

_UNKNOWN_VENDOR = "vendor not in (select vendor from vendor_connectors)"
_UNKNOWN_KIND = "kind not in ('new_field', 'type_change')"
_MISSING_TYPES = f"(kind = 'type_change' and old_type is null) or (not {_UNKNOWN_KIND} and new_type is null)"

_MODELS = {
    "stg_product_price": (
        marts_sql.STAGED_PRICES,
        "product_name, price_rand, effective_price_rand",
    ),
    "price_comparison": (marts_sql.PRICE_COMPARISON, "*"),
    "price_trend": (marts_sql.PRICE_TREND, "* exclude (last_ingested_at)"),
    "vendor_position": (marts_sql.VENDOR_POSITION, "* exclude (discounted_share)"),
    "drift_summary": (marts_sql.DRIFT_SUMMARY, "vendor, field, kind, detected_at"),
}
_ALL_MODEL_TESTS = " union all ".join(
    f"""
    select '{model}', 'not_null', name, value
    from (unpivot (select count(*) - count(columns(*)) as "\\0" from (select {required_columns} from {model})) on columns(*))
    union all
    select '{model}', 'accepted_values', 'vendor', count(distinct vendor) from {model} where {_UNKNOWN_VENDOR}"""
    for model, (_, required_columns) in _MODELS.items()
)

DATA_TEST_RESULTS = f"""
with {", ".join(f"{model} as ({statement})" for model, (statement, _) in _MODELS.items())},
results(model, test, column_name, failures) as (
    {_ALL_MODEL_TESTS}
    union all select 'price_comparison', 'unique_pair', '', count(*)
        from (select 1 from price_comparison group by product_name, vendor having count(*) > 1)
    union all select 'price_comparison', 'premium_non_negative', '', count(*)
        from price_comparison where premium_over_cheapest_rand < 0
    union all select 'price_trend', 'unique', 'trend_key', count(*)
        from (select 1 from price_trend group by trend_key having count(*) > 1)
    union all select 'price_trend', 'consistent', '', count(*) from price_trend
        where observation_count < 1
            or avg_effective_price_rand not between min_effective_price_rand and max_effective_price_rand
    union all select 'vendor_position', 'unique', 'vendor', count(*)
        from (select 1 from vendor_position group by vendor having count(*) > 1)
    union all select 'vendor_position', 'is_fraction', 'cheapest_win_share', count(*)
        from vendor_position where cheapest_win_share not between 0 and 1
    union all select 'vendor_position', 'is_fraction', 'discounted_share', count(*)
        from vendor_position where discounted_share not between 0 and 1
    union all select 'vendor_position', 'wins_bounded', '', count(*)
        from vendor_position where times_as_cheapest > products_listed
    union all select 'drift_summary', 'accepted_values', 'kind', count(distinct kind)
        from drift_summary where {_UNKNOWN_KIND}
    union all select 'drift_summary', 'types_present', '', count(*) from drift_summary where {_MISSING_TYPES}
)
select *, if(failures = 0, 'pass', 'fail') as status from results
"""

SOURCE_FRESHNESS = """
with checks as (
    select timestamptz '2025-04-01 12:00:00+00' + to_hours(24 * range) as checked_at,
        (select max(ingested_at) from product_price) as max_loaded_at
    from range(3)
),
aged as (select *, (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 1e6 as age from checks)
select checked_at, max_loaded_at, floor(age)::bigint as age_seconds,
    case when age is null or age > 48 * 3600 then 'error' when age > 24 * 3600 then 'warn' else 'pass' end as status
from aged
"""

VENDOR_LOAD_HEALTH = """
select vendor, bool_or(segment is not null) as listed, count(id) as silver_rows, count(distinct ingested_at) as loads,
    max(ingested_at) as last_ingested_at,
    case when last_ingested_at >= timestamptz '2025-03-31 12:00:00+00' then 'pass'
        when last_ingested_at >= timestamptz '2025-03-30 12:00:00+00' then 'warn' else 'error' end as status,
    count(*) filter (ingested_at > observed_at + interval 48 hours) as late_rows,
    max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3.6e9 as max_lag_hours
from product_price full join vendor_connectors using (vendor)
group by vendor
"""

MISSING_DAYS = """
with missing as (
    select vendor, date '2025-01-01' + unnest(range(90))::int as dt from vendor_connectors
    except select vendor, (observed_at at time zone 'UTC')::date from product_price
),
islands as (
    select *, dt - row_number() over (partition by vendor order by dt)::int as island
    from missing left join (select distinct vendor, dt, true as landed from bronze_lines) using (vendor, dt)
)
select vendor, min(dt) as start_date, max(dt) as end_date, count(*)::int as days, count(landed)::int as days_in_bronze
from islands group by vendor, island
"""

LINE_RECONCILIATION = f"""
with {BRONZE_RECORDS}, {FIELDS}, {harmonized()},
loaded as (
    select vendor, (observed_at at time zone 'UTC')::date as dt, count(*) as silver_rows from product_price group by all
)
select vendor, dt, count(distinct file_name) as files, count(*) as lines, count(*) filter ({is_blank("line")}) as blank,
    count(*) filter (fits is null) - blank as corrupt, count(*) filter (not fits) as oversize,
    count(*) filter (fits and product_name is null) as no_name,
    count(*) filter (fits and product_name is not null and price_rand is null) as no_price,
    count(*) filter (fits and product_name is not null and price_rand is not null) as usable,
    coalesce(any_value(silver_rows), 0) as already_in_silver
from bronze_lines left join harmonized using ({POSITION}) left join loaded using (vendor, dt)
group by vendor, dt
"""

MISSING_VALUES = """
select id, 'product_name' as column_name, vendor, observed_at from product_price where product_name is null
union all select id, 'price_rand', vendor, observed_at from product_price where price_rand is null
"""

TIED_OBSERVATIONS = f"""
with {marts_sql.STAGED}
select product_name, vendor, observed_at, count(*) as row_count,
    count(distinct effective_price_rand) as distinct_prices,
    min(effective_price_rand) as min_price_rand, max(effective_price_rand) as max_price_rand,
    count(distinct ingested_at) as loads
from staged group by all having row_count > 1
"""

UNKNOWN_VALUES = f"""
with offenders(table_name, column_name, value) as (
    select 'vendor_feed', 'vendor', vendor from vendor_feed where {_UNKNOWN_VENDOR}
    union all select 'bronze_lines', 'vendor', vendor from bronze_lines where {_UNKNOWN_VENDOR}
    union all select 'product_price', 'vendor', vendor from product_price where {_UNKNOWN_VENDOR}
    union all select 'schema_drift_log', 'vendor', vendor from schema_drift_log where {_UNKNOWN_VENDOR}
    union all select 'schema_drift_log', 'kind', kind from schema_drift_log where {_UNKNOWN_KIND}
)
select *, count(*) as n_records from offenders group by all
"""

OUT_OF_RANGE_RATIOS = f"""
with measures(id, measure, vendor, offending_value) as (
    select id, 'discount_share', vendor, (price_rand - discounted_price_rand) / nullif(price_rand, 0) from product_price
    union all
    select id, 'loyalty_share', vendor, {extras_member("loyalty_discount_pct", "int", "float")}::double / 100
    from product_price
)
select * from measures where offending_value < 0 or offending_value > 1
"""

DRIFT_MISSING_TYPES = (
    f"select * exclude (detected_at) from schema_drift_log where {_MISSING_TYPES}"
)
