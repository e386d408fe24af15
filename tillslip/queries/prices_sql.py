"""DuckDB SQL equivalents of the queries in ``queries.prices``."""

from tillslip.queries.json_sql import SPACE, extras_member
from tillslip.queries.marts_sql import (
    CLOSES,
    OFFERS,
    PRICE_TREND,
    STAGED,
    VENDOR_POSITION,
    cents_mean,
)

PRICE_DASHBOARD = f"""
with {OFFERS},
products as (
    select product_name, count(*) as vendors, min(vendor) filter (premium_over_cheapest_rand = 0) as cheapest_vendor,
        count(*) filter (premium_over_cheapest_rand = 0) as tied_vendors,
        min(effective_price_rand) as cheapest_price_rand,
        min(effective_price_rand) filter (premium_over_cheapest_rand > 0) as next_price_rand,
        max(effective_price_rand) as dearest_price_rand, max(premium_over_cheapest_rand) as max_saving_rand
    from compared group by product_name
)
select p.*, standing.cheapest_win_share as vendor_win_share, trend.avg_effective_price_rand as vendor_day_avg_rand
from products p
join offers o on o.product_name = p.product_name and o.vendor = p.cheapest_vendor
join ({VENDOR_POSITION}) standing on standing.vendor = o.vendor
join ({PRICE_TREND}) trend on trend.vendor = o.vendor and trend.price_date = o.price_date
"""

SWITCHING_SAVINGS = f"""
with {OFFERS},
switches as (
    select a.vendor as from_vendor, b.vendor as to_vendor, a.effective_price_rand - b.effective_price_rand as saving
    from offers a join offers b on a.product_name = b.product_name and a.vendor <> b.vendor
)
select from_vendor, to_vendor, count(*) as shared_products, count(*) filter (saving > 0) as cheaper_products,
    count(*) filter (saving = 0) as equal_products, sum(saving)::decimal(28,2) as net_saving_rand,
    sum(greatest(saving, 0))::decimal(28,2) as best_saving_rand
from switches group by all
"""

VENDOR_POSITION_HISTORY = f"""
with {STAGED},
mondays as (select timestamptz '2025-01-06 00:00:00+00' + to_hours(168 * range) as as_of from range(14)),
known as (
    select * from mondays join staged on ingested_at < as_of
    qualify row_number() over (partition by as_of, product_name, vendor order by observed_at desc, id desc) = 1
),
compared as (
    select *, effective_price_rand - min(effective_price_rand) over (partition by as_of, product_name) as premium
    from known
)
select as_of, vendor, count(*) as products_listed, count(*) filter (premium = 0) as times_as_cheapest,
    {cents_mean("premium", "decimal(11,2)")} as avg_premium_over_cheapest_rand,
    rank() over (partition by as_of order by times_as_cheapest desc)::int as vendor_rank
from compared group by as_of, vendor
"""

PRICE_CHANGES = f"""
with {CLOSES}
select later.vendor, later.product_name, later.price_date, earlier.price_date as previous_date,
    earlier.effective_price_rand as old_price_rand, later.effective_price_rand as new_price_rand,
    new_price_rand - old_price_rand as change_rand,
    if(old_price_rand > 0, new_price_rand / old_price_rand, null) as ratio,
    if(later.price_rand <> earlier.price_rand, 'shelf', 'discount') as cause
from closes later
join closes earlier
    on (earlier.vendor, earlier.product_name, earlier.close_no) = (later.vendor, later.product_name, later.close_no - 1)
where earlier.effective_price_rand <> later.effective_price_rand
"""

PROMOTION_EPISODES = f"""
with {CLOSES},
neighboured as (
    select *, lag(effective_price_rand) over days as price_before, lead(id) over days is null as is_last
    from closes window days as (partition by vendor, product_name order by price_date)
),
promoted as (
    select *, close_no - row_number() over (partition by vendor, product_name order by price_date) as island
    from neighboured where discounted_price_rand < price_rand
)
select vendor, product_name, min(price_date) as start_date, max(price_date) as end_date, count(*) as days_seen,
    min(effective_price_rand) as lowest_price_rand, max(price_rand - discounted_price_rand) as max_discount_rand,
    first(price_before order by price_date) as price_before_rand, lowest_price_rand < price_before_rand as real_saving,
    bool_or(is_last) as ongoing
from promoted group by vendor, product_name, island
"""

TREND_ROLLUP = f"""
with {STAGED},
labelled as (
    select staged.*, vendor as seller, coalesce(segment, 'unlisted') as trade, strftime(price_date, '%Y-%m') as period
    from staged left join vendor_connectors using (vendor)
)
select case grouping(period, trade, seller) when 0 then 'vendor_month' when 1 then 'segment_month'
        when 3 then 'month' else 'total' end as level,
    coalesce(trade, 'ALL') as segment, coalesce(seller, 'ALL') as vendor, coalesce(period, 'ALL') as month,
    count(*) as observation_count, count(distinct product_name) as products,
    count(discounted_price_rand) as discounted_rows,
    {cents_mean("effective_price_rand")} as avg_effective_price_rand,
    min(effective_price_rand) as min_effective_price_rand, max(effective_price_rand) as max_effective_price_rand
from labelled group by rollup (period, trade, seller) having count(*) > 0
"""

VENDOR_PRICE_INDEX = f"""
with {STAGED},
weekly as (
    select *, date_trunc('week', price_date)::date as week_start,
        dense_rank() over (partition by vendor order by week_start) as week_no
    from staged where effective_price_rand > 0
    qualify row_number() over (partition by vendor, product_name, week_start order by observed_at desc, id desc) = 1
),
links as (
    select later.vendor, later.week_start, count(earlier.id) as matched_products,
        coalesce(geomean(later.effective_price_rand / earlier.effective_price_rand), 1) as link
    from weekly later
    left join weekly earlier
        on earlier.vendor = later.vendor and earlier.product_name = later.product_name
        and earlier.week_no = later.week_no - 1
    group by all
)
select *, 100 * product(link) over (partition by vendor order by week_start) as price_index from links
"""

PRICE_OUTLIERS = f"""
with {STAGED},
medians as (
    select product_name, median(effective_price_rand::decimal(11,3)) as median_price_rand, count(*) as prices
    from staged where effective_price_rand > 0 group by product_name
)
select id, vendor, product_name, effective_price_rand, median_price_rand,
    case when effective_price_rand <= 0 then 'not_positive'
        when prices >= 5 and effective_price_rand > 5 * median_price_rand then 'high'
        when prices >= 5 and 5 * effective_price_rand < median_price_rand then 'low' end as reason
from staged left join medians using (product_name)
where reason is not null
"""

UNIT_PRICES = rf"""
with {OFFERS},
sized as (
    select *, regexp_extract(
        ' ' || lower(product_name) || ' ', '(?s).*{SPACE}(?:([0-9]+)x)?([0-9]+(?:\.[0-9]+)?) ?(g|kg|ml|l|pk){SPACE}',
        ['packs', 'number', 'written']
    ) as size, nullif(
        coalesce(try_cast(size['packs'] as double), 1) * try_cast(size['number'] as double)
            / if(size['written'] in ('g', 'ml'), 1000, 1), 0
    ) as quantity
    from offers
)
select product_name, vendor, effective_price_rand,
    case when quantity is null then null when size['written'] in ('g', 'kg') then 'kg'
        when size['written'] = 'pk' then 'piece' else 'l' end as unit,
    quantity, effective_price_rand / quantity as unit_price
from sized
"""

AREA_LOYALTY_PRICES = f"""
with {STAGED},
visits as (
    select *, {extras_member("shop_area", "str")} as shop_area,
        {extras_member("loyalty_discount_pct", "int", "float")}::double as stated,
        if(stated between 0 and 100, stated, 0) as loyalty
    from staged
)
select shop_area, product_name, count(*) as observations, count(distinct vendor) as vendors,
    count(*) filter (loyalty > 0) as loyalty_rows, avg(effective_price_rand) as avg_price_rand,
    avg(effective_price_rand * (1 - loyalty / 100)) as avg_net_price_rand,
    rank() over (partition by product_name order by (sum(effective_price_rand) * 100)::bigint / count(*))::int
        as area_rank
from visits where shop_area is not null group by shop_area, product_name
"""

ASSORTMENT_CHANGES = """
with listings as (
    select *, dense_rank() over (partition by vendor order by month) as month_no,
        count(*) over (partition by product_name, month) as sellers
    from (
        select distinct vendor, product_name, date_trunc('month', observed_at at time zone 'UTC')::date as month
        from product_price where product_name is not null
    )
),
ranges as (
    select vendor, month, list(product_name) as names, count(*) filter (sellers = 1) as exclusive,
        coalesce(lag(names) over (partition by vendor order by month), []) as names_before
    from listings group by vendor, month
)
select vendor, month, len(names) as products, len(list_intersect(names, names_before)) as kept,
    products - kept as added,
    len(names_before) - kept as dropped, exclusive
from ranges
"""
