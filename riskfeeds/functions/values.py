"""Column helpers for provider values: counts, labels, array elements and missing fields."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty, as required of person, call and phone identifiers."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~F.rlike(text, F.lit(r"(?U)\S"))


def as_count(text: Column | str) -> Column:
    """Parse a string of one to nine digits as an integer; null for anything else, such as ``N/A`` or ``-1``."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,9}\z")).cast("int")


def log_count(count: Column) -> Column:
    """Compute ``ln(1 + count)``, treating null or negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def list_length(elements: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(elements), F.lit(0))


def last_matching(elements: Column | str, key: str, label: str) -> Column:
    """Return the last element whose ``key`` equals ``label``, or null if none matches."""
    return F.try_element_at(
        F.filter(elements, lambda element: element[key] == label), F.lit(-1)
    )


def default_if_absent(value: Column, is_present: Column) -> Column:
    """Cast the value to string, defaulting to ``""`` if its parent is missing. Explicit nulls are preserved."""
    return F.when(is_present, value.cast("string")).otherwise("")


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate value counts to their mode, ignoring nulls and breaking ties by the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-frequency, value.alias("value"))))[
        "value"
    ]
