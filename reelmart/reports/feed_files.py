"""What became of each file."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.json_values import string_value
from reelmart.functions.text import NOT_AVAILABLE
from reelmart.functions.times import timestamp_ntz_literal
from reelmart.operators.skew import find_frequent_values
from reelmart.plans.documents import explode_json_arrays
from reelmart.plans.revenues import RECORD_KEY, RECORD_SCHEMA
from reelmart.runtime.scratch import materialize
from reelmart.sources.csv_feed import parse_file_texts

RECENT_MINUTES = 15


def filter_recent_rows(
    rows: DataFrame,
    time_column: str,
    minutes: int = RECENT_MINUTES,
    now: datetime | None = None,
) -> DataFrame:
    """The rows from ``minutes`` before ``now`` onwards, which defaults to the newest time."""
    end = timestamp_ntz_literal(now) if now else rows.agg(F.max(time_column)).scalar()
    return rows.filter(
        F.col(time_column) >= end - F.make_dt_interval(mins=F.lit(minutes))
    )


def get_recent_rejects(files: DataFrame, minutes: int = RECENT_MINUTES) -> DataFrame:
    """The rejected records of the last minutes of loading. Older files are not parsed."""
    records = parse_file_texts(
        filter_recent_rows(files, "arrived_at", minutes), RECORD_SCHEMA
    )
    return records.filter("row_number IS NOT NULL AND error IS NOT NULL").select(
        "source_name",
        "row_number",
        "column_name",
        "error",
        F.col("arrived_at").alias("loaded_at"),
    )


def summarize_file_loads(files: DataFrame) -> DataFrame:
    """Per revenue file, how many records load or fail and where it first goes wrong."""
    is_accepted = F.isnull("error")
    rejected_row = F.when(~is_accepted, F.col("row_number"))
    # The failing column goes by its position, as numbers keep this a plain hash aggregate.
    columns = F.lit([rule.column for rule in RECORD_SCHEMA])
    failing_position = F.array_position(columns, F.col("column_name")).cast("int")
    tallies = (
        parse_file_texts(files, RECORD_SCHEMA)
        .groupBy("source_name")
        .agg(
            F.count("row_number").alias("records"),
            F.count_if(is_accepted).alias("accepted"),
            F.count(rejected_row).alias("rejected"),
            F.sum(F.when(is_accepted, F.col("revenue")).otherwise(0)).alias(
                "accepted_revenue"
            ),
            F.min(rejected_row).alias("first_error_row"),
            F.min_by(failing_position, rejected_row).alias("first_position"),
        )
    )
    status = (
        F.when(F.col("records") == 0, "empty")
        .when(F.col("rejected") == 0, "loaded")
        .when(F.col("accepted") == 0, "failed")
        .otherwise("partial")
    )
    return tallies.select(
        "source_name",
        "records",
        "accepted",
        "rejected",
        "accepted_revenue",
        status.alias("status"),
        "first_error_row",
        F.try_element_at(columns, "first_position").alias("first_error_column"),
    )


def _flag_load_status(raw: DataFrame) -> DataFrame:
    """Per key and load of a file: the row ``count``, ``is_outdated`` and ``is_current``."""
    # A hot key turns up in so many files that its history is split by the day of landing.
    (hot_hashes,) = find_frequent_values(
        raw.select(F.xxhash64(*RECORD_KEY).alias("key")), ["key"]
    )
    is_hot = F.xxhash64(*RECORD_KEY).isin(hot_hashes)
    day = F.when(is_hot, F.unix_date(F.col("stg_created_date").cast("date"))).otherwise(
        0
    )
    landed = raw.withColumn("day", day)

    load_columns = ("source_modified_date", "source_name", "stg_created_date")
    load = F.struct(*load_columns)
    modified = F.col("source_modified_date")
    key = Window.partitionBy(*RECORD_KEY)
    hot_days = (
        landed.filter(is_hot)
        .groupBy(*RECORD_KEY, "day")
        .agg(F.max(load).alias("newest"))
    )
    other_days = hot_days.select(
        *RECORD_KEY,
        "day",
        F.max("newest").over(key).alias("newest_of_all_days"),
        F.max("newest.source_modified_date")
        .over(key.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("newest_before_today"),
    )

    # Rows that landed together are sorted oldest first, so none of them outdates another.
    so_far = Window.partitionBy(*RECORD_KEY, "day").orderBy(
        "stg_created_date", modified
    )
    all_day = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    newest_so_far = F.greatest(F.max(modified).over(so_far), "newest_before_today")
    newest_load = F.greatest(F.max(load).over(all_day), "newest_of_all_days")
    return (
        landed.groupBy(*RECORD_KEY, "day", *load_columns)
        .count()
        # The number of hot keys and the calendar bound this broadcast.
        .join(F.broadcast(other_days), [*RECORD_KEY, "day"], "left")
        .withColumns(
            {"is_outdated": newest_so_far > modified, "is_current": newest_load == load}
        )
    )


def summarize_superseded_files(raw: DataFrame) -> DataFrame:
    """Per source file, how many keys it still supplies and how many rows were old on landing."""
    return (
        _flag_load_status(raw)
        .groupBy("source_name")
        .agg(
            F.sum("count").alias("landed_rows"),
            F.count_distinct("stg_created_date").alias("loads"),
            F.count_if("is_current").alias("current_keys"),
            F.sum(F.when(F.col("is_outdated"), F.col("count")).otherwise(0)).alias(
                "outdated_rows"
            ),
        )
    )


def profile_document_keys(files: DataFrame) -> DataFrame:
    """Per top-level key of the objects in JSON array files, how it is filled."""
    objects = explode_json_arrays(files.select("file_text"), "file_text").select(
        F.explode(
            F.array(F.try_variant_get("element", "$", "map<string,variant>"))
        ).alias("fields")
    )
    entries = objects.filter("fields IS NOT NULL").select(
        F.posexplode_outer("fields").alias("position", "json_key", "value")
    )
    entries = entries.withColumn("text", string_value("value"))
    # Every object is counted under its first key, which gives their number without a second parse.
    profile = entries.groupBy("json_key").agg(
        F.count("*").alias("present"),
        F.count_if(F.zeroifnull("position") == 0).alias("objects"),
        F.count_if(F.is_variant_null("value")).alias("null_values"),
        F.count_if(F.col("text") == NOT_AVAILABLE).alias("na_values"),
        F.max(F.length("text")).alias("max_length"),
    )
    profile = materialize(profile, "key-profile")
    absent = profile.agg(F.sum("objects")).scalar() - F.col("present")
    return profile.filter("json_key IS NOT NULL").select(
        "json_key",
        "present",
        absent.alias("absent"),
        "null_values",
        "na_values",
        "max_length",
    )
