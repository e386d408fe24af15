"""Brute-force DuckDB SQL equivalents of the queries in ``queries.matching``."""

from tillslip.queries.json_sql import SPACE, extras_member
from tillslip.queries.marts_sql import STAGED

_SIMILAR = f"""names as (select distinct product_name as name from product_price where product_name is not null),
words as (
    select *, count(*) over (partition by name) as size
    from (select distinct name, unnest(string_split_regex(lower(name), '{SPACE}+')) as word from names) where word <> ''
),
alike as (
    select a.name as name_a, b.name as name_b, count(*)::int as shared_words,
        count(*) / (a.size + b.size - count(*)) as similarity
    from words a join words b on a.word = b.word and a.name < b.name
    group by a.name, b.name, a.size, b.size having similarity >= 0.75
)"""

_CLUSTERS = f"""{_SIMILAR},
barcodes as (
    select distinct product_name as name, {extras_member("barcode", "str")} as barcode
    from (select distinct product_name, extras from product_price where product_name in (select name from words))
),
links(name, other) as (
    select name_a, name_b from alike
    union select name_b, name_a from alike
    union select a.name, b.name from barcodes a join barcodes b using (barcode) where barcode <> ''
),
reachable(product_name, name) as (
    select name, name from names
    union select product_name, other from reachable join links using (name)
),
clusters as (select product_name, min(name) as cluster_name, count(*) as cluster_size from reachable group by all)"""

SIMILAR_NAMES = f"with {_SIMILAR} select * from alike"

NAME_CLUSTERS = f"with recursive {_CLUSTERS} select * from clusters"

MATCHED_COMPARISON = f"""
with recursive {_CLUSTERS}, {STAGED},
offers as (
    select * from staged join clusters using (product_name)
    qualify row_number() over (partition by cluster_name, vendor order by observed_at desc, id desc) = 1
)
select cluster_name, vendor, product_name, effective_price_rand,
    min(effective_price_rand) over (partition by cluster_name) as cheapest_price_rand,
    effective_price_rand - cheapest_price_rand as premium_over_cheapest_rand,
    count(*) over (partition by cluster_name) as vendors
from offers
"""
