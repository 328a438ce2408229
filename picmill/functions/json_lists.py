"""Column expressions for the interchange format, which stores an image's records as one JSON array.

``from_json`` alone is too permissive in some ways (it ignores trailing text, accepts a bare object
as an array and coerces numbers to strings) and too strict in others (one mismatched element nulls
the whole array). These helpers parse a valid array in a single pass and fall back to per-element
parsing only when that fails.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from picmill.functions.values import bind, column, finite, is_finite, quoted
from picmill.schema import DOUBLE, STRING, STRING_MAP, VECTOR, struct

_STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def _strict_parse_sql(
    col_name: str, dtype: DataType, json_sql: str | None = None
) -> str:
    """Build SQL that parses a JSON column into a one-element array of ``dtype``; null on any mismatch.

    ``json_sql`` is an optional SQL expression for a transformed version of the column to parse instead.

    The input is parsed as the first entry of an envelope object, which has exactly the two expected
    keys only if the input is one complete value. The keys are hashes of the input, so the input
    cannot forge them.
    """
    json_sql = json_sql or quoted(col_name)
    first_key, last_key = (
        f"concat('{prefix}', xxhash64({quoted(col_name)}))" for prefix in "az"
    )
    return f"""
        transform(
            array(from_json(
                concat('{{"envelope":{{"', {first_key}, '":[', {json_sql}, '],"', {last_key}, '":[]}}}}'),
                'envelope map<string, array<{dtype.simpleString()}>>, damage string',
                map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                    'columnNameOfCorruptRecord', 'damage'))),
            parsed -> if(
                parsed.damage IS NULL AND map_keys(parsed.envelope) = array({first_key}, {last_key})
                    AND array_size(map_values(parsed.envelope)[0]) = 1,
                map_values(parsed.envelope)[0], NULL)
        )[0]"""


def _parse_list(
    col_name: str, element_type: DataType, json_sql: str | None = None
) -> Column:
    return F.expr(
        f"{_strict_parse_sql(col_name, ArrayType(element_type), json_sql)}[0]"
    )


def is_json(col_name: str) -> Column:
    """Return whether the column holds exactly one complete JSON value."""
    return F.expr(f"{_strict_parse_sql(col_name, STRING)} IS NOT NULL")


def _mixed_list_object_flags(col_name: str) -> Column:
    # Elements parsed as text lose their quotes, so blank out strings to avoid mistaking them for objects.
    elements = _parse_list(
        col_name,
        STRING,
        f"""regexp_replace({quoted(col_name)}, r'{_JSON_STRING}', '""')""",
    )
    return F.transform(
        elements, lambda element: F.coalesce(element.startswith("{"), F.lit(False))
    )


def object_flags(col_name: str) -> Column:
    """Flag which elements of a JSON array are objects; null if the column is not a JSON array."""
    fast_path_flags = F.transform(
        _parse_list(col_name, struct()), lambda element: element.isNotNull()
    )
    return F.coalesce(fast_path_flags, _mixed_list_object_flags(col_name))


def _parse_objects(col_name: str, dtype: DataType) -> Column:
    """Parse the elements of a JSON array as ``dtype``, replacing non-objects with null."""
    per_element_fallback = F.zip_with(
        _parse_list(col_name, STRING),
        _mixed_list_object_flags(col_name),
        lambda element, is_object: F.when(
            is_object, F.from_json(element, dtype, _STRICT_NUMBERS)
        ),
    )
    return F.coalesce(_parse_list(col_name, dtype), per_element_fallback)


def parse_records(col_name: str, fields: Mapping[str, DataType]) -> Column:
    """Parse a JSON array into structs, with null for non-objects. Read fields with ``record_field``."""
    parse_types = {
        field: VariantType() if dtype == STRING else dtype
        for field, dtype in fields.items()
    }
    return _parse_objects(col_name, struct(**parse_types))


def record_field(record: Column, name: str, dtype: DataType) -> Column:
    """Return a field of a parsed record, or null if it is missing or has the wrong JSON type."""
    value = record[name]
    if dtype == STRING:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    return value if dtype == VECTOR else json_safe(value, dtype)


def parse_string_maps(col_name: str) -> Column:
    """Parse a JSON array into string maps, with null for non-objects. Nested values remain JSON text."""
    return F.transform(_parse_objects(col_name, STRING_MAP), _deduplicate_map_keys)


def _deduplicate_map_keys(entries: Column) -> Column:
    keys = F.map_keys(entries)
    last_entries = F.filter(
        F.map_entries(entries),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"]) + index
        == F.size(keys),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(entries)


def map_field(entries: Column | str, name: str, dtype: DataType) -> Column:
    """Parse a string map value as ``dtype``; null if it is missing or cannot be parsed."""
    text = F.try_element_at(entries, F.lit(name))
    if dtype == STRING:
        return text
    parsed = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit("}")),
        struct(value=dtype),
        _STRICT_NUMBERS,
    )
    return bind(parsed, lambda record: record_field(record, "value", dtype))


def json_safe(value: Column | str, dtype: DataType) -> Column:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    value = column(value)
    if dtype == DOUBLE:
        return finite(value)
    if dtype == VECTOR:
        all_finite = is_finite(F.array_min(value)) & is_finite(F.array_max(value))
        return F.when(all_finite, value).otherwise(F.transform(value, finite))
    if isinstance(dtype, StructType):
        fields = (
            json_safe(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
