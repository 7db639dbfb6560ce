"""Schema, keys and deduplication order for daily revenue records."""

from pyspark.sql import DataFrame

from reelmart.operators.changes import filter_upserts
from reelmart.operators.latest import latest_per_key_partitioned
from reelmart.operators.validation import Rule

# The six fields of a revenue file, in column order.
RECORD_SCHEMA = (
    Rule("id", max_length=36),
    Rule("revenue_date", "date"),
    Rule("title", max_length=200),
    Rule("revenue", "bigint"),
    Rule("theaters", "bigint"),
    Rule("distributor", max_length=100),
)
NO_DISTRIBUTOR = "-"

# The record grain is one row per theatrical run and day. The latest version comes from the most
# recently modified file; the other ordering columns are only deterministic tiebreakers.
RECORD_KEY = ("id", "revenue_date")
PAYLOAD_COLUMNS = ("title", "revenue", "theaters", "distributor")
RECORD_ORDER = ("source_modified_date", "source_name", *PAYLOAD_COLUMNS)
RECORD_VALUES = (*PAYLOAD_COLUMNS, "source_name", "source_modified_date")

# The fact grain is one row per film and day, so runs that share a title must be deduplicated.
FACT_KEY = ("title", "revenue_date")
TIEBREAK_ORDER = ("source_modified_date", "source_name", "id")
FACT_ORDER = ("refreshed_at", *TIEBREAK_ORDER)
FACT_VERSION = (*FACT_ORDER, "revenue", "theaters", "distributor")


def latest_revenues(raw: DataFrame) -> DataFrame:
    """Return the latest version of each record, with its lineage columns."""
    return latest_per_key_partitioned(
        raw, RECORD_KEY, (*RECORD_ORDER, "stg_created_date"), together="id"
    )


def fact_candidates(revenue_changes: DataFrame) -> DataFrame:
    """Return the upserted records that may become facts, with the columns used to rank them."""
    return filter_upserts(revenue_changes).select(
        *RECORD_KEY, *RECORD_VALUES, "refreshed_at"
    )
