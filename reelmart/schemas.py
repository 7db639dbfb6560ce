"""Explicit table schemas; none are inferred. Timestamps are UTC and amounts are in dollars."""

LINEAGE_FIELDS = "stg_created_date timestamp_ntz, source_name string, source_modified_date timestamp_ntz"
CHANGE_FIELDS = "refreshed_at timestamp_ntz, change_action string, is_update boolean"
AUDIT_FIELDS = "id bigint, created_date timestamp_ntz, updated_date timestamp_ntz"

# Archives: source files and lookup service responses stored as rows.
FILE_ARCHIVE = (
    "source_name string, source_modified_date timestamp_ntz, arrived_at timestamp_ntz, "
    "file_text string"
)
LOOKUP_RESPONSES = "title string, http_status int, body string"

# Landing and staging.
ARRIVALS = "path string, length bigint"
REVENUE_RECORD = (
    "id string, revenue_date date, title string, revenue bigint, theaters bigint, "
    "distributor string"
)
RAW_REVENUES = f"{REVENUE_RECORD}, {LINEAGE_FIELDS}"
REJECTED_REVENUES = (
    "source_name string, row_number bigint, column_name string, error string, "
    "rejected_record string, stg_created_date timestamp_ntz"
)
LATEST_REVENUES = f"{RAW_REVENUES}, versions_seen bigint"
ROLLBACK_PERIODS = "start timestamp_ntz, end timestamp_ntz"
REVENUE_CHANGES = f"{RAW_REVENUES}, {CHANGE_FIELDS}"
RAW_DETAILS = (
    "source_name string, source_modified_date timestamp_ntz, stg_created_date timestamp_ntz, "
    "load_run int, element_count bigint, response string"
)
SKIPPED_DETAIL_FILES = LINEAGE_FIELDS
LATEST_DETAILS = f"title string, response string, {LINEAGE_FIELDS}, array_position int, versions_seen bigint"
DETAIL_CHANGES = f"title string, response string, {LINEAGE_FIELDS}, {CHANGE_FIELDS}"

# Lookups.
LOOKUP_LOG = (
    "title string, status string, response string, error string, run_name string"
)
PENDING_TITLES = "title string, run_name string"

# Star schema. Columns named *date_id hold the date itself, not a surrogate key.
DIM_DATES = f"{AUDIT_FIELDS}, date_value date"
DIM_DISTRIBUTORS = f"{AUDIT_FIELDS}, distributor string"
DIM_REVIEWERS = f"{AUDIT_FIELDS}, reviewer string"
DIM_MOVIES = (
    f"{AUDIT_FIELDS}, title string, full_title string, start_year_date_id date, end_year_date_id date, "
    "rated string, release_date_id date, length_min bigint, genre array<string>, "
    "directors array<string>, writers array<string>, actors array<string>, plot string, "
    "languages array<string>, countries array<string>, awards string, poster_url string, "
    "imdb_id string, is_series boolean, dvd_release_date_id date, boxoffice bigint, "
    "production string"
)
DIM_REVIEW_RESULTS = (
    f"{AUDIT_FIELDS}, movie_id bigint, reviewer_id bigint, score_percent bigint"
)
FACT_REVENUES = (
    f"{AUDIT_FIELDS}, movie_id bigint, distributor_id bigint, date_id date, revenue bigint, "
    "theaters_number bigint"
)

# Stored rows record the version of the change that wrote them, so that a lower-precedence change
# in a later batch cannot overwrite them.
DOCUMENT_VERSION_FIELD = (
    "decided_by struct<refreshed_at:timestamp_ntz,is_update:boolean>"
)
STORED_MOVIES = f"{DIM_MOVIES}, {DOCUMENT_VERSION_FIELD}"
STORED_SCORES = f"{DIM_REVIEW_RESULTS}, {DOCUMENT_VERSION_FIELD}"
STORED_FACTS = (
    f"{FACT_REVENUES}, former_revenue bigint, decided_by struct<refreshed_at:timestamp_ntz,"
    "source_modified_date:timestamp_ntz,source_name:string,id:string>"
)

# Rows that the star schema loads quarantine, defer or pass downstream.
QUARANTINED_DETAILS = "title string, refreshed_at timestamp_ntz, column_name string, problem string, response string"
PENDING_REVENUES = (
    f"{REVENUE_RECORD}, source_name string, source_modified_date timestamp_ntz, "
    "refreshed_at timestamp_ntz"
)
UNMATCHED_SCORES = (
    "title string, reviewer string, score_percent bigint, entry int, refreshed_at timestamp_ntz, "
    "is_update boolean"
)
FILM_CHANGES = "movie_id bigint, revenue bigint, fact_rows bigint"

# Marts.
FILM_LEDGER = f"{FILM_CHANGES}, labels array<struct<factor:string,label:string>>"
MARTS = (
    "factor string, label string, total_revenue bigint, revenue bigint, fact_rows bigint, "
    "build_number int"
)

INPUT_TABLES = {
    "revenue_files": FILE_ARCHIVE,
    "movie_detail_files": FILE_ARCHIVE,
    "lookup_responses": LOOKUP_RESPONSES,
    "raw_revenues_per_day": RAW_REVENUES,
    "revenue_changes": REVENUE_CHANGES,
    "detail_changes": DETAIL_CHANGES,
    "dim_dates": DIM_DATES,
    "dim_distributors": DIM_DISTRIBUTORS,
    "dim_movies_reviewers": DIM_REVIEWERS,
    "dim_movies": DIM_MOVIES,
    "dim_reviews_results": DIM_REVIEW_RESULTS,
    "fact_revenues": FACT_REVENUES,
}
