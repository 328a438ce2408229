"""Column expressions for parsing CSV text.

Spark's CSV reader applies one header to all files, by position. Each metadata file has its own
header, so the files are parsed with regular expressions and fields are looked up by name.
Fields are quoted with double quotes, which are escaped by doubling. Quoted fields may span lines,
backslashes are literal, and lines end in LF or CRLF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from picmill.functions.text import lower_case, strip
from picmill.functions.values import column

_BYTE_ORDER_MARK = chr(0xFEFF)
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+"


def extract_header(text: Column | str) -> Column:
    """Extract the header record, skipping any byte-order mark and empty lines; '' for an empty file."""
    return F.regexp_extract(
        text, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+({RECORD_PATTERN})", 1
    )


def records(text: Column | str) -> Column:
    """Split CSV text into records, header first, skipping any byte-order mark and empty lines."""
    pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({RECORD_PATTERN})(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields."""
    record = column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(field, pattern, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def clean_column_name(name: Column) -> Column:
    """Lowercase and trim a column name, then replace spaces with underscores."""
    return F.replace(strip(lower_case(name)), F.lit(" "), F.lit("_"))


def column_names(header: Column) -> Column:
    """Return a header's normalized column names, or an empty array for an empty header."""
    names = F.transform(split_fields(F.nullif(header, F.lit(""))), clean_column_name)
    return F.coalesce(names, F.array())


def get_field_by_name(
    names: Column | str, values: Column | str, name: Column
) -> Column:
    """Return the value of the first column called ``name``, or null if it is empty or missing."""
    position = F.array_position(names, name).cast("int")
    return F.nullif(F.get(values, position - 1), F.lit(""))
