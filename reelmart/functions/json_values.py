"""Column expressions for parsing JSON strings into variant values."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that input data cannot spoof the sentinel.
_END_SENTINEL = f'["{uuid.uuid4().hex}"]'


def _parse_strict(text: Column | str, value_type: str) -> Column:
    """Parse a string that must be exactly one JSON value, with no trailing content.

    Spark's parsers stop after the first value and ignore the rest. To detect trailing content,
    wrap the input in an array, append a sentinel, and check that it parses as the second element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f",{_END_SENTINEL}]"))
    parsed = F.from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS)

    def unwrap_value(pair: Column) -> Column:
        return F.when(F.to_json(F.get(pair, 1)) == _END_SENTINEL, F.get(pair, 0))

    # Bind the result to a lambda argument so the JSON is parsed once rather than per reference.
    return F.get(F.transform(F.array(parsed), unwrap_value), 0)


def parse_value(text: Column | str) -> Column:
    """Parse exactly one JSON value into a variant; return null for any other input."""
    return _parse_strict(text, "variant")


def parse_array(text: Column | str) -> Column:
    """Parse exactly one JSON array into an array of variants; return null for any other input.

    Each element is a separate variant, so the array may exceed the per-variant size limit.
    """
    return _parse_strict(text, "array<variant>")


def string_value(value: Column | str) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def get_text_field(value: Column | str, key: str) -> Column:
    """Return an object field as a string, or null if missing. The key is case-sensitive."""
    return F.try_variant_get(value, f"$.{key}", "string")
