"""Data quality checks on raw revenue records.

Each window partition holds one row per date of a theatrical run, so skew can't inflate its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import median_of_sorted
from reelmart.plans.revenues import (
    TIEBREAK_ORDER,
    FACT_KEY,
    PAYLOAD_COLUMNS,
    RECORD_KEY,
    RECORD_ORDER,
    latest_revenues,
)

NEIGHBOUR_DAYS = 7
MIN_NEIGHBOURS = 4
OUTLIER_FACTOR = 10


def _month_start() -> Column:
    return F.trunc("revenue_date", "month").alias("month_start")


def find_key_violations(raw: DataFrame) -> DataFrame:
    """Find duplicate record keys in the raw rows and duplicate fact keys in the latest rows."""

    def find_duplicates(df: DataFrame, rule: str, key_column: str) -> DataFrame:
        key_counts = df.groupBy(
            F.col(key_column).alias("key_value"), "revenue_date"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*PAYLOAD_COLUMNS).alias("variants"),
        )
        return key_counts.filter("row_count > 1").select(F.lit(rule).alias("rule"), "*")

    return find_duplicates(raw, "id_date", "id").union(
        find_duplicates(latest_revenues(raw), "title_date", "title")
    )


def reconcile_raw_rows(raw: DataFrame, documents: DataFrame) -> DataFrame:
    """Total the raw rows and revenue by month and outcome: superseded, collided, orphan or ready.

    Each deduplication step keeps one row per key along with the count and sum of its input rows,
    so the totals for dropped rows can be derived by subtraction.
    """
    records = raw.groupBy(*RECORD_KEY).agg(
        F.max(F.struct(*RECORD_ORDER)).alias("latest"),
        F.count("*").alias("landed_rows"),
        F.sum("revenue").alias("landed_revenue"),
    )
    facts = (
        records.select("*", "latest.*")
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.sum("landed_revenue").alias("landed_revenue"),
            F.count("*").alias("latest_rows"),
            F.sum("revenue").alias("latest_revenue"),
            F.max(F.struct(*TIEBREAK_ORDER, "revenue"))["revenue"].alias(
                "fact_revenue"
            ),
        )
    )
    known_titles = documents.select("title", F.lit("ready").alias("outcome")).distinct()
    outcomes = F.expr("""stack(3,
            'superseded', landed_rows - latest_rows, landed_revenue - latest_revenue,
            'collided', latest_rows - 1, latest_revenue - fact_revenue,
            coalesce(outcome, 'orphan'), 1L, fact_revenue
        )""").alias("fate", "rows", "revenue")
    return (
        facts.join(known_titles, "title", "left")
        .select(_month_start(), outcomes)
        .filter("rows > 0")
        .groupBy("month_start", "fate")
        .agg(F.sum("rows").alias("row_count"), F.sum("revenue").alias("total_revenue"))
    )


def summarize_restatements(raw: DataFrame) -> DataFrame:
    """Summarize the count, size and delay of revenue restatements per distributor and month."""
    version = F.struct(*RECORD_ORDER)
    versions = raw.groupBy(*RECORD_KEY).agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    change = F.col("last.revenue") - F.col("first.revenue")
    delay_days = F.datediff("last.source_modified_date", "first.source_modified_date")
    return versions.groupBy(
        F.col("last.distributor").alias("distributor"), _month_start()
    ).agg(
        F.count("*").alias("records"),
        F.count_if(change != 0).alias("restated"),
        F.sum(change).alias("net_change"),
        F.sum(F.abs(change)).alias("absolute_change"),
        F.max(F.when(change != 0, delay_days)).alias("max_delay_days"),
    )


def find_date_gaps(raw: DataFrame) -> DataFrame:
    """Find the missing date ranges between the reported dates of each theatrical run."""
    previous_date = F.lag("revenue_date").over(
        Window.partitionBy("id").orderBy("revenue_date")
    )
    date_pairs = (
        raw.select(*RECORD_KEY).distinct().withColumn("previous", previous_date)
    )
    return date_pairs.select(
        "id",
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("revenue_date", 1).alias("gap_end"),
        (F.datediff("revenue_date", "previous") - 1).alias("missing_days"),
    ).filter("missing_days > 0")


def find_outliers(latest_records: DataFrame) -> DataFrame:
    """Find revenues over ``OUTLIER_FACTOR`` times above or below their run's nearby-day median."""
    run_window = Window.partitionBy("id").orderBy("day")
    neighbours = F.concat(
        F.collect_list("revenue").over(run_window.rangeBetween(-NEIGHBOUR_DAYS, -1)),
        F.collect_list("revenue").over(run_window.rangeBetween(1, NEIGHBOUR_DAYS)),
    )
    revenue = F.col("revenue").cast("double")
    median = F.col("typical_revenue")
    direction = F.when(revenue > median * OUTLIER_FACTOR, "high").when(
        revenue * OUTLIER_FACTOR < median, "low"
    )
    return (
        latest_records.withColumn("day", F.unix_date("revenue_date"))
        .withColumn("neighbours", neighbours)
        # The explode blocks predicate pushdown, so filters don't re-evaluate the array sort.
        .withColumn("neighbours", F.explode(F.array(F.sort_array("neighbours"))))
        .withColumn("typical_revenue", median_of_sorted(F.col("neighbours")))
        .filter(
            (F.size("neighbours") >= MIN_NEIGHBOURS)
            & (median > 0)
            & direction.isNotNull()
        )
        .select(*RECORD_KEY, "revenue", "typical_revenue", direction.alias("direction"))
    )
