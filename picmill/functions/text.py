"""Column expressions for OCR text. Whitespace always means Unicode whitespace."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from picmill.functions.values import column

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
_WORD = r"(?U)\S+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def lower_case(text: Column | str) -> Column:
    """Lowercase the text. ASCII bypasses ``lower``, which takes seconds to load tables on first use."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; null for null input."""
    return column(text).rlike(r"(?U)\S")


def words(text: Column | str) -> Column:
    """Split the text into whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text; 0 for null input."""
    return F.size(words(F.coalesce(text, F.lit(""))))


def join_tokens(tokens: Column) -> Column:
    """Join the text of OCR tokens with single spaces; '' if there are none."""
    return F.coalesce(F.array_join(tokens["text"], " "), F.lit(""))


def first_non_empty(*candidates: Column | str) -> Column:
    """Return the first candidate that is neither null nor '', else ''. Whitespace counts as non-empty."""
    return F.coalesce(*(F.nullif(text, F.lit("")) for text in candidates), F.lit(""))
