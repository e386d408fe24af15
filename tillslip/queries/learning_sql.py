"""DuckDB SQL equivalents of the model-independent columns in ``queries.learning``."""

from tillslip.queries.drift_sql import RENAME_CANDIDATES
from tillslip.queries.json_sql import BRONZE_RECORDS, FIELDS, extras_member, is_blank
from tillslip.queries.marts_sql import STAGED


def _labels(label_expr: str) -> str:
    return f"""
with counted as (
    select product_name, {label_expr} as text, count(*) as uses, min(id) as first_id
    from product_price where product_name is not null group by all
)
select product_name, first(text order by uses desc, text) filter (text is not null) as label,
    case when label is null then 'unlabelled' when min(first_id) % 5 = 0 then 'test' else 'train' end as split
from counted group by product_name
"""


CATEGORY_LABELS = _labels(extras_member("category", "str"))

BARCODE_LABELS = _labels(f"nullif({extras_member('barcode', 'str')}, '')")

RENAMED_FIELDS = f"""
select vendor, new_field as field, min(old_canonical) as inherited from ({RENAME_CANDIDATES})
where needs_mapping group by all having count(distinct old_canonical) = 1
"""

FIELD_LABELS = f"""
with {BRONZE_RECORDS}, {FIELDS}
select distinct fields.vendor, field,
    coalesce(canonical_field, inherited, if(fields.vendor in (select vendor from field_map), 'extras', null)) as label
from fields left join ({RENAMED_FIELDS}) using (vendor, field)
left join field_map on field_map.vendor = fields.vendor and raw_field = field
"""

LAST_AND_ACTUAL_PRICES = f"""
with {STAGED}
select vendor, product_name,
    last(effective_price_rand order by observed_at, id) filter (price_date < date '2025-03-25') as last_price_rand,
    median(effective_price_rand::decimal(11,3))
        filter (price_date between date '2025-03-25' and date '2025-03-31') as actual_price_rand
from staged where effective_price_rand > 0 group by all having last_price_rand is not null
"""

PRODUCT_PROFILES = f"""
with {STAGED}
select product_name, geomean(effective_price_rand) as geo_mean_price,
    count(discounted_price_rand) / count(*) as discounted_share, count(distinct vendor) as vendors
from staged where effective_price_rand > 0 group by product_name
"""

DELIVERY_SIZES = f"""
with {BRONZE_RECORDS}, {STAGED},
delivered as (select vendor, dt, count(*) as lines from bronze_lines where not {is_blank("line")} group by all),
awaited as (
    select vendor, unnest(generate_series(min(dt), (select max(dt) from delivered), interval 1 day))::date as dt
    from delivered group by vendor
    except select vendor, price_date from staged
)
select vendor, dt, coalesce(lines, 0) as lines, coalesce(whole, 0) as records
from delivered full join awaited using (vendor, dt)
left join (select vendor, dt, count(*) as whole from records group by all) using (vendor, dt)
"""
