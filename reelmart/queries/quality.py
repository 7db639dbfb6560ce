"""Data quality reports for raw revenues and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.documents import flatten_documents
from reelmart.plans.revenues import latest_revenues
from reelmart.reports import feed_files, feed_records, sketches, star_audits, titles
from reelmart.sources.inputs import InputTables, read_inputs
from reelmart.warehouse import STAR_TABLES


def _read_raw_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir)["raw_revenues_per_day"]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_documents(InputTables(spark, data_dir)["movie_detail_files"])


def audit_staging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (run ID, date) keys and (title, date) collisions in raw revenues."""
    return feed_records.find_key_violations(_read_raw_revenues(spark, data_dir))


def reconcile_raw_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw revenues to facts with row counts and revenue by month and load outcome."""
    return feed_records.reconcile_raw_rows(
        _read_raw_revenues(spark, data_dir), _read_documents(spark, data_dir)
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restatements of initially reported revenue by distributor and month."""
    return feed_records.summarize_restatements(_read_raw_revenues(spark, data_dir))


def superseded_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source files staging still depends on and which delivered outdated rows."""
    return feed_files.summarize_superseded_files(_read_raw_revenues(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps within each theatrical run that need a backfill."""
    return feed_records.find_date_gaps(_read_raw_revenues(spark, data_dir))


def flag_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag revenue outliers, such as unit errors and refunds, relative to nearby days in the run."""
    return feed_records.find_outliers(
        latest_revenues(_read_raw_revenues(spark, data_dir))
    )


def missing_titles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles without film details and the revenue excluded from the marts as a result."""
    revenues = latest_revenues(_read_raw_revenues(spark, data_dir))
    return titles.find_unmatched_titles(revenues, _read_documents(spark, data_dir))


def suggest_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match titles without film details to known titles to find likely misspellings."""
    return titles.title_suggestions(
        _read_raw_revenues(spark, data_dir), _read_documents(spark, data_dir)
    )


def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles linked by shared run IDs, which indicate spelling variants or misattributed rows."""
    return titles.group_linked_titles(_read_raw_revenues(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct titles in the feed by distributor and month, for planning lookups."""
    return sketches.estimate_distinct_titles(_read_raw_revenues(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which titles and distributors account for at least 1% of feed rows."""
    return sketches.find_heavy_hitters(
        _read_raw_revenues(spark, data_dir), ("title", "distributor")
    )


def audit_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star schema rows that violate unique or foreign key constraints."""
    inputs = InputTables(spark, data_dir)
    return star_audits.find_constraint_violations(
        {table: inputs[table] for table in STAR_TABLES}
    )


def stale_facts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose source records were deleted. Loads never remove these facts."""
    tables = read_inputs(
        spark, data_dir, "revenue_changes", "fact_revenues", "dim_movies"
    )
    return star_audits.find_stale_facts(*tables)


def withdrawn_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored scores missing from their film's latest document. Loads never remove them."""
    table_names = (
        "detail_changes",
        "dim_reviews_results",
        "dim_movies",
        "dim_movies_reviewers",
    )
    return star_audits.find_stale_scores(*read_inputs(spark, data_dir, *table_names))


def reconcile_boxoffice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each film's total fact revenue with the gross reported by the lookup service."""
    tables = read_inputs(spark, data_dir, "dim_movies", "fact_revenues")
    return star_audits.reconcile_gross_revenue(*tables)
