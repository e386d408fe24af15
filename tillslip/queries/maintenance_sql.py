"""DuckDB SQL equivalents of the queries in ``queries.maintenance``."""

from tillslip.queries.json_sql import (
    BRONZE_RECORDS,
    FIELDS,
    POSITION,
    harmonized,
    is_blank,
    strict_json,
)
from tillslip.queries.marts_sql import PRICE_TREND, VENDOR_POSITION, over

ARCHIVED_DAYS = f"""
select vendor, dt, count(distinct file_name) as source_files, count(*) as lines,
    sum(length(line))::bigint as characters,
    first(line order by file_name, line_no) as first_line, last(line order by file_name, line_no) as last_line
from bronze_lines where not {is_blank("line")} group by vendor, dt
"""

DUPLICATE_ROWS = """
select id, vendor, observed_at, ingested_at, first_value(id) over copies as kept_id
from product_price
window copies as (
    partition by vendor, product_name, price_rand, discounted_price_rand, original_price_rand, extras, observed_at
    order by ingested_at, id
)
qualify ingested_at > first_value(ingested_at) over copies
"""

REMAPPED_RECORDS = f"""
with {BRONZE_RECORDS}, {FIELDS},
additions as (
    select distinct vendor, unnest(['shelf_price', 'priceInclTax', 'long_name']) as raw_field,
        unnest(['price_rand', 'price_rand', 'product_name']) as canonical_field
    from field_map
),
corrected_map as (from field_map union all from additions anti join field_map using (vendor, raw_field)),
{harmonized("earlier")}, {harmonized("later", "corrected_map")}
select {POSITION}, earlier.product_name as old_product_name, later.product_name as new_product_name,
    earlier.price_rand as old_price_rand, later.price_rand as new_price_rand,
    new_product_name is not null and new_price_rand is not null
        and (old_product_name is null or old_price_rand is null) as now_usable
from earlier join later using ({POSITION})
where old_product_name is distinct from new_product_name or old_price_rand is distinct from new_price_rand
"""

_VALUES = "product_name, price_rand, discounted_price_rand, original_price_rand"

# Silver rows after mapping unlisted vendors' extras to canonical fields. The row id is used as the line number.
_RECOVERED = f"""records as (
    select * from (
        select '' as vendor, date '1970-01-01' as dt, '' as file_name, id as line_no, {strict_json("extras")} as payload
        from product_price anti join vendor_connectors using (vendor)
    ) where json_type(payload) = 'OBJECT'
),
shared_map as (
    select '' as vendor, raw_field, canonical_field from field_map group by raw_field, canonical_field
    qualify row_number() over (partition by raw_field order by count(*) desc, canonical_field) = 1
),
{FIELDS}, {harmonized("found", "shared_map")},
recovered as materialized (
    select old.* replace (
        coalesce(old.product_name, if(fits, found.product_name, null)) as product_name,
        coalesce(old.price_rand, found.price_rand) as price_rand,
        coalesce(old.discounted_price_rand, found.discounted_price_rand) as discounted_price_rand,
        coalesce(old.original_price_rand, found.original_price_rand) as original_price_rand
    )
    from product_price old left join found on line_no = id
)"""

ONBOARDING_REPORT = f"""
with {_RECOVERED},
listed as (from product_price semi join vendor_connectors using (vendor)),
repairs as (
    select vendor, count(*) as repairs
    from (select id, vendor, {_VALUES} from recovered except select id, vendor, {_VALUES} from product_price)
    group by vendor
),
trend as (
    select vendor, count(*) as days, sum(observation_count)::bigint as observations
    from {over(PRICE_TREND, "recovered")} group by vendor
)
select vendor, vendor not in (select vendor from vendor_connectors) as newly_accepted,
    coalesce(repairs, 0) as repaired_rows, coalesce(earlier.times_as_cheapest, 0) as wins_before,
    coalesce(later.times_as_cheapest, 0) as wins_after, coalesce(later.products_listed, 0) as products_listed,
    coalesce(days, 0) as trend_days, coalesce(observations, 0) as trend_observations
from (select distinct vendor from product_price) left join repairs using (vendor) left join trend using (vendor)
left join {over(VENDOR_POSITION, "listed")} earlier using (vendor)
left join {over(VENDOR_POSITION, "recovered")} later using (vendor)
"""

_FITS_WAREHOUSE = """length(vendor) <= 50 and coalesce(length(product_name), 0) <= 200
    and not contains(concat(vendor, product_name, extras), chr(0))"""

WAREHOUSE_CHANGES = f"""
with {_RECOVERED},
held as (
    select id, vendor, {_VALUES} from product_price
    where ingested_at < timestamptz '2025-03-16 00:00:00+00' and {_FITS_WAREHOUSE}
),
wanted as (select id, vendor, {_VALUES} from recovered anti join ({DUPLICATE_ROWS}) using (id) where {_FITS_WAREHOUSE})
select id as source_id, if(id in (select id from held), 'update', 'insert') as action, vendor, {_VALUES}
from (from wanted except from held)
union all select id, 'delete', vendor, {_VALUES} from held anti join wanted using (id)
"""
