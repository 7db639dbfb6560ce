"""Validation of string columns against declared types and lengths."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import integer, iso_date, null_if_placeholder

MISSING = "missing"
TOO_LONG = "too_long"
MALFORMED = "malformed"

_PARSERS = {"date": iso_date, "bigint": integer}
_TYPE_DESCRIPTIONS = {
    "date": "a real date written yyyy-MM-dd",
    "bigint": "a 64-bit integer",
}


@dataclass(frozen=True)
class Rule:
    """A column's expected type (``string``, ``date`` or ``bigint``) and constraints."""

    column: str
    type: str = "string"
    max_length: int | None = None
    required: bool = True

    def read(self, text: Column) -> Column:
        return text if self.type == "string" else _PARSERS[self.type](text)

    def problem(self, text: Column, parsed: Column | None = None) -> Column:
        """Return ``MISSING``, ``TOO_LONG`` or ``MALFORMED``, or null if the text is valid.

        Pass the ``parsed`` value, if available, to avoid parsing the text again.
        """
        error = F.when(text.isNull(), MISSING if self.required else None)
        if self.max_length is not None:
            error = error.when(F.length(text) > self.max_length, TOO_LONG)
        if self.type != "string":
            error = error.when(
                F.isnull(self.read(text) if parsed is None else parsed), MALFORMED
            )
        return error

    def in_words(self, error: Column) -> Column:
        return (
            F.when(error == MISSING, "the value is absent, null or badly quoted")
            .when(
                error == TOO_LONG,
                f"the value is longer than {self.max_length} characters",
            )
            .when(
                error == MALFORMED,
                f"the value is not {_TYPE_DESCRIPTIONS.get(self.type)}",
            )
        )


def nullify_placeholders(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str]
) -> DataFrame:
    """Replace placeholder tokens in the given columns with null."""
    return df.withColumns(
        {name: null_if_placeholder(F.col(name), *tokens) for name in columns}
    )


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse each rule's column as its declared type and add each row's first validation error.

    ``column_name`` and ``error`` give the failing column and reason; both are null for valid rows.
    """
    value_cols = {f"_{r.column}_value": r.read(F.col(r.column)) for r in rules}
    error_cols = {
        f"_{r.column}_problem": r.problem(F.col(r.column), F.col(name))
        for r, name in zip(rules, value_cols)
    }
    errors = [(rule, F.col(name)) for rule, name in zip(rules, error_cols)]
    output_cols = {
        **{rule.column: F.col(name) for rule, name in zip(rules, value_cols)},
        "column_name": F.coalesce(
            *(F.when(e.isNotNull(), rule.column) for rule, e in errors)
        ),
        "error": F.coalesce(*(rule.in_words(error) for rule, error in errors)),
    }
    validated = df.withColumns(value_cols).withColumns(error_cols)
    return validated.withColumns(output_cols).drop(*value_cols, *error_cols)
