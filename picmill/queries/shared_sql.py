"""SQL fragments shared across queries."""

WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
NON_WHITESPACE_PATTERN = f"'[^{WHITESPACE_CHARS}]'"
WORD_PATTERN = f"'[^{WHITESPACE_CHARS}]+'"
TRIM_PATTERN = f"'^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$'"
HAS_IMAGE_EXTENSION = r"regexp_matches(lower(path), '\.(jpg|jpeg|png)$')"
NONZERO_EMBEDDING = "len(list_filter(embedding, lambda x: x <> 0)) > 0"
VALID_EMBEDDING = f"len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) AND {NONZERO_EMBEDDING}"

_JSON_NUMERIC_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "DOUBLE": _JSON_NUMERIC_TYPES,
    "FLOAT": _JSON_NUMERIC_TYPES,
}


def json_elements(column: str) -> str:
    """Build SQL that extracts the elements of a JSON array, or null for any other value."""
    return f"CASE WHEN try(json_type({column})) = 'ARRAY' THEN json_extract({column}, '$[*]') END"


def json_records(table: str, column: str) -> str:
    """Build SQL that explodes a JSON array column into one row per object, aliased as ``record``."""
    return f"""
        SELECT path, subreddit, filename, (place - 1)::INTEGER AS record_index, record
        FROM {table}, unnest({json_elements(column)}) WITH ORDINALITY AS element(record, place)
        WHERE json_type(record) = 'OBJECT'
    """


def json_value(name: str, sql_type: str = "VARCHAR") -> str:
    """Build SQL that extracts a field of ``record`` as ``sql_type``, or null on a JSON type mismatch."""
    if sql_type.endswith("[]"):
        allowed_types = f"['NULL', {_JSON_TYPES[sql_type[:-2]]}]"
        type_check = f"= 'ARRAY' AND list_has_all({allowed_types}, json_type(record, '$.{name}[*]'))"
    else:
        type_check = f"IN ({_JSON_TYPES[sql_type]})"
    cast_expr = f"try_cast(json_extract_string(record, '$.{name}') AS {sql_type})"
    return f"CASE WHEN json_type(record, '$.{name}') {type_check} THEN {cast_expr} END"


def json_fields(sql_type: str, *names: str) -> str:
    """Build a select list that extracts the named fields of ``record`` as ``sql_type``."""
    return ", ".join(f"{json_value(name, sql_type)} AS {name}" for name in names)
