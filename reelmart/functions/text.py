"""Parse loosely formatted strings into typed values. Invalid input returns null and never raises."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"
LIST_SEPARATOR = ", "

_GROUPED_DIGITS = r"(?:\d++|\d{1,3}(?:,\d{3})++)"
_YEAR = r"(?!0000)\d{4}"
_YEAR_RANGE = rf"\A({_YEAR})(?:[-–]({_YEAR})?)?\z"

# Matches one CSV field and its delimiter. \G anchors each match to the end of the previous one,
# so matching stops at the first field with malformed quoting.
_CSV_FIELD = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+)(?:,|\z)'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def null_if_placeholder(text: Column, *placeholders: str) -> Column:
    """Replace the given placeholder values with null."""
    return F.when(~text.isin(*placeholders), text)


def integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _null_unless_matches(text, r"[+-]?\d+").try_cast("bigint")


def parse_amount(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """Parse an integer such as ``1234`` or ``1,234`` with an optional unit prefix or suffix."""
    prefix_pattern = re.escape(prefix)
    suffix_pattern = re.escape(suffix)
    validated = _null_unless_matches(
        text, rf"\s*[+-]?(?:{prefix_pattern})?{_GROUPED_DIGITS}(?:{suffix_pattern})?\s*"
    )
    return F.regexp_replace(validated, r"[^\d-]", "").try_cast("bigint")


def iso_date(text: Column) -> Column:
    """Parse a valid ISO date such as ``2020-03-06``."""
    return _null_unless_matches(text, rf"{_YEAR}-\d\d-\d\d").try_cast("date")


def written_date(text: Column) -> Column:
    """Parse a valid date formatted like ``6 Mar 2020`` or ``06 MAR 2020``."""
    return F.try_to_date(
        _null_unless_matches(text, rf"\d\d? [A-Za-z]{{3}} {_YEAR}"), "d MMM yyyy"
    )


def parse_year_range(text: Column) -> tuple[Column, Column]:
    """Parse ``2018``, ``2018-2020`` or ``2019–`` into 1 January of the start and optional end year."""
    start_date, end_date = (
        F.regexp_extract(text, _YEAR_RANGE, group).try_cast("date") for group in (1, 2)
    )
    return start_date, end_date


def split_list(text: Column) -> Column:
    """Split a list delimited by a comma and a space, without trimming or deduplicating."""
    return F.split(null_if_placeholder(text, NOT_AVAILABLE), LIST_SEPARATOR)


def normalize_title(title: Column | str) -> Column:
    """Lowercase and trim a title, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(title)), " {2,}", " ")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, stopping at the first field with malformed quoting.

    Quoting is optional, and embedded double quotes are escaped by doubling. Fields are not trimmed.
    """

    def unquote(field: Column) -> Column:
        content = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(line, F.lit(_CSV_FIELD), 1), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))
