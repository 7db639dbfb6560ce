"""Extraction of film documents from JSON files and deduplication by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.json_values import parse_array, string_value, get_text_field
from reelmart.operators.enrichment import REQUESTED_TITLE_KEY
from reelmart.operators.latest import latest_per_key

DOCUMENT_KEY = ("title",)
DOCUMENT_ORDER = ("source_modified_date", "source_name", "array_position")


def explode_json_arrays(files: DataFrame, text_column: str) -> DataFrame:
    """Explode each file's JSON array into rows of a variant ``element`` and ``array_position``."""
    elements = F.posexplode(parse_array(text_column))
    other_columns = [column for column in files.columns if column != text_column]
    return files.select(*other_columns, elements.alias("array_position", "element"))


def _elements_with_title(files: DataFrame, text_column: str) -> DataFrame:
    title = string_value(
        F.try_variant_get("element", f"$.{REQUESTED_TITLE_KEY}", "variant")
    )
    return (
        explode_json_arrays(files, text_column)
        .withColumn("title", title)
        .filter("title IS NOT NULL")
    )


def flatten_documents(files: DataFrame, text_column: str = "file_text") -> DataFrame:
    """Return one row per element with a requested ``title``, keeping the file's other columns.

    ``response`` is canonical JSON, so equivalent documents serialize to the same string.
    """
    documents = _elements_with_title(files, text_column)
    return documents.withColumn("response", F.to_json("element")).drop("element")


def latest_documents(files: DataFrame) -> DataFrame:
    """Return the latest document per title by file modification time, name and array position."""
    return latest_per_key(flatten_documents(files), DOCUMENT_KEY, DOCUMENT_ORDER)


def latest_document_fields(files: DataFrame, **keys: str) -> DataFrame:
    """Extract the given keys from each title's latest document without shuffling full documents."""
    fields = (
        get_text_field("element", key).alias(column) for column, key in keys.items()
    )
    documents = _elements_with_title(files, "file_text").select(
        "title", *DOCUMENT_ORDER, *fields
    )
    return latest_per_key(documents, DOCUMENT_KEY, DOCUMENT_ORDER).select(
        "title", *keys
    )


def with_document_fields(df: DataFrame, **keys: str) -> DataFrame:
    """Add the given JSON keys of each staged ``response`` as string columns."""
    parsed = df.withColumn("_document", F.try_parse_json("response"))
    fields = {column: get_text_field("_document", key) for column, key in keys.items()}
    return parsed.withColumns(fields).drop("_document")
