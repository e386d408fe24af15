"""DuckDB SQL reference implementations of ``queries.drift``."""

from tillslip.queries.json_sql import (
    BRONZE_RECORDS,
    FIELDS,
    POSITION,
    drift_events,
    members,
    strict_json,
    type_name,
)

_FIELD_MAPPINGS = "(select vendor, raw_field as field, canonical_field from field_map)"

DRIFT_EVENTS = f"""
with {BRONZE_RECORDS}, {FIELDS}, {drift_events()}
select {POSITION}, field, kind, old_type, new_type from events
"""

DRIFT_FIELDS = f"""
with {BRONZE_RECORDS}, {FIELDS}, {drift_events()}
select {POSITION}, coalesce(drift_fields, []) as schema_drift_fields from records left join drifted using ({POSITION})
"""

REGISTRY_STATE = f"""
with {BRONZE_RECORDS}, {FIELDS},
last_seen as (
    select vendor, field, last(value_type order by dt, file_name, line_no) as last_type from fields group by all
)
select vendor, field, coalesce(last_type, registry.known_type) as known_type,
    case when registry.known_type is null then 'added' when last_type <> registry.known_type then 'changed'
        else 'same' end as state
from schema_registry registry full join last_seen using (vendor, field)
"""

FIELD_TYPES = f"""
with {BRONZE_RECORDS}, {FIELDS}
select vendor, field, value_type, count(*) as records, count(*) / any_value(total) as share,
    min(dt) as first_dt, max(dt) as last_dt
from fields join (select vendor, count(*) as total from records group by vendor) using (vendor)
group by vendor, field, value_type
"""

RENAME_CANDIDATES = f"""
with {BRONZE_RECORDS}, {FIELDS},
days as (
    select vendor, dt, count(*) as total, row_number() over (partition by vendor order by dt) as day_no
    from records group by vendor, dt
),
presence as (
    select vendor, field, dt, day_no, count(*) >= total / 2 as common from fields join days using (vendor, dt)
    group by vendor, field, dt, day_no, total
),
lives as (
    select vendor, field, canonical_field, min(dt) as first_dt, min(day_no) as first_day, max(day_no) as last_day,
        arg_min(common, dt) as starts_common, arg_max(common, dt) as ends_common
    from presence left join {_FIELD_MAPPINGS} using (vendor, field) group by all
)
select stopped.vendor, stopped.field as old_field, started.field as new_field, started.first_dt as renamed_on,
    stopped.canonical_field as old_canonical, started.canonical_field as new_canonical,
    old_canonical is not null and new_canonical is null as needs_mapping
from lives stopped join lives started on started.vendor = stopped.vendor and started.first_day = stopped.last_day + 1
where stopped.ends_common and started.starts_common
"""

VANISHED_FIELDS = f"""
with {BRONZE_RECORDS}, {FIELDS},
last_seen as (select vendor, field, max(dt) as last_seen_dt from fields group by all)
select vendor, field, last_seen_dt, count(*) as records_since, canonical_field
from schema_registry left join last_seen using (vendor, field) left join {_FIELD_MAPPINGS} using (vendor, field)
join records using (vendor)
where last_seen_dt is null or dt > last_seen_dt
group by vendor, field, last_seen_dt, canonical_field having last_seen_dt is null or count(distinct dt) >= 3
"""

PAYLOAD_SHAPES = f"""
with {BRONZE_RECORDS}, {FIELDS},
shaped as (
    select {POSITION}, coalesce(string_agg(field || ':' || value_type, ',' order by field), '') as shape,
        row_number() over (partition by vendor order by dt, file_name, line_no) as record_no
    from records left join fields using ({POSITION}) group by {POSITION}
)
select vendor, shape, row_number() over (partition by vendor order by min(record_no)) as version_no,
    count(*) as records,
    min(dt) as first_dt, max(dt) as last_dt
from shaped group by vendor, shape
"""

NESTED_PATHS = f"""
with recursive {BRONZE_RECORDS},
nodes as (
    select {POSITION}, '' as path, 0 as depth, payload as node from records
    union all
    select {POSITION}, path || '/' || replace(replace(child.field, '~', '~0'), '/', '~1'), depth + 1, child.value
    from (
        select *, unnest(if(
            json_type(node) = 'ARRAY',
            list_transform(json_extract(node, '$[*]'), lambda element: {{'field': '*', 'place': 0, 'value': element}}),
            {members("node")}
        )) as child
        from nodes
    )
)
select vendor, path, {type_name("node")} as value_type, depth, count(*) as occurrences,
    count(distinct (dt, file_name, line_no)) as records
from nodes where depth > 0 group by all
"""

UNMAPPED_FIELDS = f"""
with keys as (
    select *, unnest({members("object")}, max_depth := 2)
    from (select *, count(*) over (partition by vendor) as total, {strict_json("extras")} as object from product_price)
)
select vendor, field as extra_key, count(*) as rows_with_key, count(*) / any_value(total) as share,
    count(*) filter (product_name is null or price_rand is null) as unusable_rows,
    list_sort(list(distinct {type_name("value")})) as value_types, max(observed_at) as last_observed_at
from keys group by vendor, field
"""

DRIFT_MONITOR = """
with events as (
    select *, lag(old_type) over (partition by vendor, field order by detected_at, id) as old_type_before,
        max(detected_at) over () as log_end
    from (select * exclude (id), max(id) as id from schema_drift_log group by all)
)
select vendor, field, count(*) as events, count(*) filter (kind = 'new_field') as new_fields,
    count(*) filter (kind = 'type_change') as type_changes, min(detected_at) as first_detected_at,
    max(detected_at) as last_detected_at, last(new_type order by detected_at, id) as current_type,
    count(*) filter (kind = 'type_change' and new_type = old_type_before) as reversals,
    count(*) filter (detected_at > log_end - interval 168 hours) as recent_events
from events group by vendor, field
"""

REGISTRY_LOG_FINDINGS = """
with logged as (
    select vendor, field, new_type as logged_type, detected_at from schema_drift_log
    where kind in ('new_field', 'type_change') and new_type is not null
    qualify row_number() over (partition by vendor, field order by detected_at desc, id desc) = 1
)
select vendor, field, known_type, logged_type, detected_at,
    case when logged_type is null then 'not_logged' when known_type is null then 'not_registered'
        else 'type_differs' end as finding
from schema_registry full join logged using (vendor, field)
where known_type is distinct from logged_type
"""
