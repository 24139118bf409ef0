"""The CSV dialect used by the report and the cleaned feeds.

There is no header. Double-quoted fields may contain commas and use a backslash to escape quotes and
backslashes. An unquoted empty field is null, while ``""`` is the empty string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads any field equal to nullValue (the empty string by default) as null. Use a sentinel made
# of Unicode noncharacters so that only unquoted empty fields are read as null.
READ_OPTIONS = {"nullValue": "￿￾"}

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def to_csv_line(columns: Sequence[Column | str]) -> Column:
    """Serialize the columns as one CSV record without altering their values."""
    return F.to_csv(F.struct(*columns), WRITE_OPTIONS)


def parse_csv_line(line: Column | str, schema: StructType) -> Column:
    """Parse a CSV line by position. Missing trailing fields are null and extra fields are ignored."""
    return F.from_csv(line, schema.simpleString(), READ_OPTIONS)


def has_valid_quoting(line: Column | str) -> Column:
    """Check that every quote in a line opens or closes a whole field, or is escaped inside a quoted field."""
    return F.rlike(line, F.lit(rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"))


def has_unpaired_quote(line: Column | str) -> Column:
    """Check for an odd number of unescaped quotes, as in the first and last lines of a multiline record."""
    unescaped_count = F.regexp_count(F.regexp_replace(line, r"(?s)\\.", ""), F.lit('"'))
    return F.contains(line, F.lit('"')) & (unescaped_count % 2 == 1)


def count_delimiters(line: Column | str) -> Column:
    """Count the commas outside quoted fields, assuming the line has valid quoting."""
    return F.regexp_count(
        F.regexp_replace(line, f"(?s){_QUOTED_FIELD_PATTERN}", ""), F.lit(",")
    )
