"""DuckDB SQL fragments for JSON payload parsing, field mapping and schema drift detection."""

SPACE = r"[\t-\r\x{85}\p{Z}]"
POSITION = "vendor, dt, file_name, line_no"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def is_blank(expr: str) -> str:
    return f"regexp_full_match({expr}, '{SPACE}*')"


def strict_json(expr: str) -> str:
    """Return SQL that parses ``expr`` as strict JSON, yielding null if it is invalid.

    By default, DuckDB would also accept NaN, infinity and trailing commas.
    """
    outside_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[]}}]')"
    )
    return (
        f"if(json_valid({expr}) and not {has_nonstandard_syntax}, {expr}, null)::json"
    )


def type_name(expr: str) -> str:
    return f"""case json_type({expr}) when 'VARCHAR' then 'str' when 'BOOLEAN' then 'bool' when 'ARRAY' then 'list'
        when 'OBJECT' then 'dict' when 'NULL' then 'NoneType'
        else if(regexp_full_match({expr}::varchar, '-?[0-9]+'), 'int', 'float') end"""


def members(payload: str) -> str:
    """Return SQL that lists a JSON object's members. A duplicate key keeps its first position and last value."""
    keys = f"json_keys({payload})"
    last_value = f"list_reverse(json_extract({payload}, '$.*'))[list_position(list_reverse({keys}), name)]"
    deduped = (
        f"list_filter({keys}, lambda name, place: list_position({keys}, name) = place)"
    )
    return f"list_transform({deduped}, lambda name, place: {{'field': name, 'place': place, 'value': {last_value}}})"


def extras_member(key: str, *types: str) -> str:
    """Return SQL that extracts a top-level silver ``extras`` value as text, or null if its type is not in ``types``."""
    value = f"list_filter({members(strict_json('extras'))}, lambda member: member.field = '{key}')[1].value"
    type_list = ", ".join(f"'{name}'" for name in types)
    return f"list_transform([{value}], lambda found: if({type_name('found')} in ({type_list}), found ->> '$', null))[1]"


BRONZE_RECORDS = f"""parsed as (select *, {strict_json("line")} as envelope from bronze_lines),
records as (
    select {POSITION}, envelope -> '$.raw_payload' as payload from parsed
    where json_type(envelope, '$.raw_payload') = 'OBJECT'
)"""

# Feed rows have no file position, so use record_id as the line number.
FEED_RECORDS = f"""records as (
    select * from (
        select vendor, run_date as dt, '' as file_name, record_id as line_no, {strict_json("payload")} as payload
        from vendor_feed
    ) where json_type(payload) = 'OBJECT'
)"""

FIELDS = f"""fields as (
    select *, {type_name("value")} as value_type, value ->> '$' as text,
        case when value_type in ('int', 'float') then text
            when value_type = 'bool' then if(text = 'true', '1', '0')
            when value_type = 'str' then nullif(regexp_extract(
                {trimmed("replace(replace(text, 'R', ''), ',', '')")},
                '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'
            ), '') end as number
    from (select {POSITION}, unnest({members("payload")}, max_depth := 2) from records)
)"""


def harmonized(cte_name: str = "harmonized", field_map: str = "field_map") -> str:
    """Return a CTE that maps records to the canonical schema. Requires the ``records`` and ``fields`` CTEs."""

    def select_last(column: str, expr: str) -> str:
        return f"last({expr} order by place) filter (canonical_field = '{column}') as {column}"

    price_columns = ("price_rand", "discounted_price_rand", "original_price_rand")
    return f"""{cte_name} as (
    select {POSITION}, {select_last("product_name", "if(value_type = 'str', text, null)")},
        {", ".join(select_last(column, "try_cast(number as decimal(10,2))") for column in price_columns)},
        dt::timestamp at time zone 'UTC' as observed_at,
        coalesce(length(product_name), 0) <= 200 and length(vendor) <= 50 as fits
    from records left join fields using ({POSITION})
    left join (select vendor, raw_field as field, canonical_field from {field_map}) using (vendor, field)
    group by {POSITION}
)"""


EXTRAS = f"""targeted as (
    select * from fields
    left join (select vendor, raw_field as field, canonical_field from field_map) using (vendor, field)
),
extras as (
    select {POSITION}, coalesce(canonical_field, field) as extra_key, canonical_field is not null as folded,
        if(folded, if(number is null, 'NoneType', 'float'), value_type) as extra_type, text, number,
        if(folded, coalesce(to_json(number::double), 'null'::json), value) as extra_value
    from targeted
    where canonical_field is null
        or canonical_field not in ('product_name', 'price_rand', 'discounted_price_rand', 'original_price_rand')
    qualify row_number() over (partition by {POSITION}, extra_key order by folded, place desc) = 1
)"""


def drift_events(
    order_by: str = "dt, file_name, line_no", condition: str = "true"
) -> str:
    """Return CTEs that detect new fields and type changes in the ``fields`` rows matching ``condition``."""
    return f"""events as (
    select {POSITION}, field, place, value_type as new_type,
        coalesce(lag(value_type) over (partition by vendor, field order by {order_by}), known_type) as old_type,
        if(old_type is null, 'new_field', 'type_change') as kind
    from fields left join schema_registry using (vendor, field)
    where {condition}
    qualify old_type is distinct from new_type
),
drifted as (select {POSITION}, list(field order by place) as drift_fields from events group by all)"""
