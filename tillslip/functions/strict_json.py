"""Strict JSON parsing that preserves key order, types and exact digits.

Drift detection and price parsing need information that Spark's JSON parsers discard: ``from_json``
cannot distinguish ``"20"`` from ``20`` and converts numbers through doubles, variants sort their keys
and reject duplicates, and both ignore text after the first value. Every string and number is therefore
first rewritten as a *tagged* string, and ``from_json`` then parses objects as ``map<string,string>``:

    =============  ==========================================
    JSON value     tagged value
    =============  ==========================================
    ``"R9.50"``    ``:R9.50``, a colon and the decoded text
    ``20.0``       ``20.0:``, the literal and a colon
    ``true``       ``true``
    ``null``       SQL null
    array, object  its JSON text, with tagged values inside
    =============  ==========================================

Input that exceeds Spark's parser limits falls back to ``outsized_json``, so there is no size limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from tillslip.functions import outsized_json
from tillslip.functions.evaluation import let, with_materialized_column
from tillslip.functions.outsized_json import ANY_STRING_LENGTH

TYPE_NAMES = ("str", "int", "float", "bool", "NoneType", "list", "dict")

# The atomic group is equivalent to a possessive quantifier, but Java runs it in a faster loop.
_STRING_BODY_PATTERN = r'(?>[^"\\]*)(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_COLON_PATTERN = r"[ \t\r\n]*+:"
# Skips punctuation and keys, then captures one value. Each match starts where the last one ended, so
# tagging stops at the first malformed token and leaves it for the parser to reject.
_NEXT_VALUE_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}"{_COLON_PATTERN})*+)(?:"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!{_COLON_PATTERN}))'
_NEXT_TAGGED_PATTERN = rf'\G((?:[^"]++|"{_STRING_BODY_PATTERN}":)*+)(?:("):({_STRING_BODY_PATTERN}")|"([^":]++):")'
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
# The sentinel contains an untagged string, so it cannot collide with tagged input.
_SENTINEL = '{"_end":"!"}'
_OBJECT_SCHEMA = "map<string,string>"


def _tag_values(text: Column) -> Column:
    return F.regexp_replace(text, _NEXT_VALUE_PATTERN, '$1"$3:$2"')


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Parse ``[text, sentinel]``. The sentinel is the second element only if the text is exactly one JSON value."""
    wrapped = F.concat(F.lit('{"pair":['), _tag_values(text), F.lit(f",{_SENTINEL}]}}"))
    return F.from_json(
        wrapped,
        f"pair array<{value_type}>, malformed string",
        _STRICT_OPTIONS | ANY_STRING_LENGTH,
    )


def _extract_valid_object(read: Column) -> Column:
    return F.when(
        read["malformed"].isNull() & (F.get(read["pair"], 1)["_end"] == "!"),
        F.get(read["pair"], 0),
    )


def is_valid(text: Column) -> Column:
    """Return whether the text is exactly one JSON value."""

    def is_single_value(read: Column) -> Column:
        return F.get(read["pair"], 1).eqNullSafe(_SENTINEL) & read["malformed"].isNull()

    return let(
        _parse_with_sentinel(text, "string"), is_single_value
    ) | outsized_json.is_valid(_tag_values(text))


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object. Null does not count as an object."""
    return is_valid(text) & text.rlike(r"\A[ \t\r\n]*+\{")


def with_struct(df: DataFrame, col_name: str, text: Column, schema: str) -> DataFrame:
    """Add a struct column of tagged values for the fields in ``schema``; null if the text is not a JSON object.

    A field declared as a map of strings is parsed in the same pass, and is null unless it is an object.
    It may contain duplicate keys, so pass it to ``with_map``. Only text that does not match the schema is reparsed.
    """
    struct_ddl = f"struct<{schema}, _end string>"

    def extract_field(members: Column, field: StructField) -> Column:
        value = members[field.name]
        return (
            _parse_entries(value) if isinstance(field.dataType, MapType) else value
        ).alias(field.name)

    def to_struct(members: Column) -> Column:
        return F.when(
            members.isNotNull(),
            F.struct(
                *(
                    extract_field(members, field)
                    for field in StructType.fromDDL(struct_ddl)
                )
            ),
        )

    parsed_df = df.withColumn("_read", _parse_with_sentinel(text, struct_ddl))
    untyped_map = let(
        let(_parse_with_sentinel(text, _OBJECT_SCHEMA), _extract_valid_object),
        _deduplicate_keys,
    )
    fallback = let(
        F.coalesce(untyped_map, outsized_json.members(_tag_values(text))), to_struct
    )
    return with_materialized_column(
        parsed_df, col_name, F.coalesce(_extract_valid_object(F.col("_read")), fallback)
    ).drop("_read")


def with_object(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Add a map column of a JSON object's tagged values in source order; null if the text is not a JSON object."""
    parsed_df = df.withColumn("_read", _parse_with_sentinel(text, _OBJECT_SCHEMA))
    entries = F.coalesce(
        _extract_valid_object(F.col("_read")), outsized_json.members(_tag_values(text))
    )
    return with_map(parsed_df, col_name, entries).drop("_read")


def with_map(df: DataFrame, col_name: str, entries: Column) -> DataFrame:
    """Add a parsed object's entries as a map column with deduplicated keys."""
    entries_df = df.withColumn("_entries", entries)
    return with_materialized_column(
        entries_df, col_name, _deduplicate_keys(F.col("_entries"))
    ).drop("_entries")


def _parse_entries(value: Column) -> Column:
    parsed = F.coalesce(
        F.from_json(value, _OBJECT_SCHEMA, ANY_STRING_LENGTH),
        outsized_json.members(value),
    )
    return F.when(value.startswith("{"), parsed)


def _deduplicate_keys(entries: Column) -> Column:
    """Deduplicate map keys, keeping each key's first position and last value."""
    keys = F.map_keys(entries)
    distinct_keys = F.array_distinct(keys)
    positions_from_end = F.transform(
        distinct_keys, lambda key: F.array_position(F.reverse(keys), key).cast("int")
    )
    last_values = F.transform(
        positions_from_end, lambda pos: F.element_at(F.map_values(entries), -pos)
    )
    return F.when(
        F.size(distinct_keys) < F.size(keys),
        F.map_from_arrays(distinct_keys, last_values),
    ).otherwise(entries)


def parse_object(value: Column) -> Column:
    """Parse a tagged object into a map for use inside other expressions. Return null for other types."""
    return let(_parse_entries(value), _deduplicate_keys)


def elements(value: Column) -> Column:
    """Return the elements of a tagged array, or null for other types."""
    parsed = F.coalesce(
        F.from_json(value, "array<string>", ANY_STRING_LENGTH),
        outsized_json.parse_array(value),
    )
    return F.when(value.startswith("["), parsed)


def is_string(value: Column) -> Column:
    return value.startswith(":")


def is_number(value: Column) -> Column:
    return value.endswith(":") & ~is_string(value)


def is_boolean(value: Column) -> Column:
    return value.isin("true", "false")


def is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def type_name(value: Column) -> Column:
    """Return the value's type from ``TYPE_NAMES``. A number literal with no fraction or exponent is an ``int``."""
    is_float = value.contains(".") | value.contains("e") | value.contains("E")
    return (
        F.when(value.isNull(), "NoneType")
        .when(is_string(value), "str")
        .when(value.endswith(":"), F.when(is_float, "float").otherwise("int"))
        .when(value.startswith("{"), "dict")
        .when(value.startswith("["), "list")
        .otherwise("bool")
    )


def string_value(value: Column) -> Column:
    """Return the contents of a tagged string, or null for other types."""
    return F.when(is_string(value), F.substr(value, F.lit(2)))


def number_literal(value: Column) -> Column:
    """Return the original literal of a tagged number, or null for other types."""
    return F.when(is_number(value), F.substring_index(value, ":", 1))


def number_value(value: Column) -> Column:
    return number_literal(value).cast("double")


def is_percentage(value: Column) -> Column:
    """Return whether a tagged number is between 0 and 100 inclusive, or null for other types.

    The literal's digits are checked too, because casting to double can round an out-of-range value to a bound.
    """
    number = number_value(value)
    literal = number_literal(value)
    is_negative = literal.rlike(r"\A-[0.]*+[1-9]")
    exceeds_power_of_ten = literal.rlike(r"\A[0.]*+1[0.]*+[1-9]")
    return ~is_negative & ((number < 100) | ((number == 100) & ~exceeds_power_of_ten))


def tag_float(number: Column) -> Column:
    """Encode a double as a tagged float. JSON has no infinity, so use ``1e999``, which parses back to infinity."""
    return F.concat(
        F.replace(number.cast("string"), F.lit("Infinity"), F.lit("1e999")), F.lit(":")
    )


def quote(text: Column) -> Column:
    """Quote and escape text as a JSON string."""
    needs_escapes = text.rlike(r'["\\\x00-\x1f]')
    escaped = F.regexp_extract(F.to_json(F.array(text)), r"(?s)\[(.*)\]", 1)
    return F.when(needs_escapes, escaped).otherwise(
        F.concat(F.lit('"'), text, F.lit('"'))
    )


def render(value: Column) -> Column:
    """Serialize a tagged value back to JSON."""
    return (
        F.when(value.isNull(), "null")
        .when(is_string(value), quote(F.substr(value, F.lit(2))))
        .when(
            is_nested(value), F.regexp_replace(value, _NEXT_TAGGED_PATTERN, "$1$2$3$4")
        )
        .otherwise(F.substring_index(value, ":", 1))
    )
