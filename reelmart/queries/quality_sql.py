"""DuckDB reference SQL for the data quality reports."""

from reelmart.queries.shared_sql import (
    CHANGED_DOCUMENTS,
    DOCUMENTS,
    LATEST_REVENUES,
    ratings_ctes,
)

_MONTH = "date_trunc('month', revenue_date)::DATE"
_VERSION_ORDER = (
    "source_modified_date, source_name, title, revenue, theaters, distributor"
)

KEY_VIOLATIONS = f"""
WITH {LATEST_REVENUES}
SELECT rule, key_value, revenue_date, count(*) AS row_count,
       count(DISTINCT (title, revenue, theaters, distributor)) AS variants
FROM (SELECT *, 'id_date' AS rule, id AS key_value FROM raw_revenues_per_day
      UNION ALL BY NAME SELECT *, 'title_date' AS rule, title AS key_value FROM latest_revenues)
GROUP BY ALL
HAVING row_count > 1
"""

ROW_OUTCOMES = f"""
WITH {DOCUMENTS},
versions AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY id, revenue_date ORDER BY ({_VERSION_ORDER}) DESC) AS is_latest
    FROM raw_revenues_per_day
),
fates AS (
    SELECT *, CASE
        WHEN NOT is_latest THEN 'superseded'
        WHEN 1 < row_number() OVER (
            PARTITION BY title, revenue_date, is_latest
            ORDER BY source_modified_date DESC, source_name DESC, id DESC) THEN 'collided'
        WHEN title IN (SELECT title FROM documents) THEN 'ready'
        ELSE 'orphan' END AS fate
    FROM versions
)
SELECT {_MONTH} AS month_start, fate, count(*) AS row_count, sum(revenue)::BIGINT AS total_revenue
FROM fates
GROUP BY ALL
"""

RESTATEMENTS = f"""
WITH records AS (
    SELECT revenue_date, last(distributor ORDER BY {_VERSION_ORDER}) AS distributor,
           last(revenue ORDER BY {_VERSION_ORDER}) - first(revenue ORDER BY {_VERSION_ORDER}) AS change,
           max(source_modified_date)::DATE - min(source_modified_date)::DATE AS delay
    FROM raw_revenues_per_day
    GROUP BY id, revenue_date
)
SELECT distributor, {_MONTH} AS month_start, count(*) AS records,
       count(*) FILTER (change <> 0) AS restated, sum(change)::BIGINT AS net_change,
       sum(abs(change))::BIGINT AS absolute_change,
       (max(delay) FILTER (change <> 0))::INT AS max_delay_days
FROM records
GROUP BY ALL
"""

SUPERSEDED_FILES = f"""
WITH {LATEST_REVENUES}
SELECT source_name, count(*) AS landed_rows, count(DISTINCT stg_created_date) AS loads,
       (SELECT count(*) FROM latest_revenues l WHERE l.source_name = r.source_name) AS current_keys,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM raw_revenues_per_day o
           WHERE o.id = r.id AND o.revenue_date = r.revenue_date
             AND o.stg_created_date < r.stg_created_date
             AND o.source_modified_date > r.source_modified_date)) AS outdated_rows
FROM raw_revenues_per_day r
GROUP BY source_name
"""

MISSING_DAYS = """
SELECT id, revenue_date + 1 AS gap_start, next_date - 1 AS gap_end,
       (next_date - revenue_date - 1)::INT AS missing_days
FROM (SELECT *, lead(revenue_date) OVER (PARTITION BY id ORDER BY revenue_date) AS next_date
      FROM raw_revenues_per_day)
WHERE missing_days > 0
"""

OUTLIERS = f"""
WITH {LATEST_REVENUES}
SELECT r.id, r.revenue_date, r.revenue, median(n.revenue::DOUBLE) AS typical_revenue,
       CASE WHEN r.revenue > 10 * typical_revenue THEN 'high'
            WHEN 10 * r.revenue < typical_revenue THEN 'low' END AS direction
FROM latest_revenues r
JOIN latest_revenues n ON n.id = r.id AND abs(n.revenue_date - r.revenue_date) BETWEEN 1 AND 7
GROUP BY r.id, r.revenue_date, r.revenue
HAVING count(*) >= 4 AND typical_revenue > 0 AND direction IS NOT NULL
"""

TITLES_WITHOUT_DETAILS = f"""
WITH {LATEST_REVENUES}, {DOCUMENTS}
SELECT title, count(DISTINCT id) AS runs, count(*) AS revenue_rows,
       sum(revenue)::BIGINT AS total_revenue, min(revenue_date) AS first_date,
       max(revenue_date) AS last_date
FROM latest_revenues ANTI JOIN documents USING (title)
GROUP BY title
"""

TITLE_GROUPS = """
WITH RECURSIVE carried AS (SELECT DISTINCT id, title FROM raw_revenues_per_day),
links AS (SELECT DISTINCT a.title, b.title AS other FROM carried a JOIN carried b USING (id)),
reached AS (
    SELECT title, other FROM links
    UNION SELECT r.title, l.other FROM reached r JOIN links l ON l.title = r.other
)
SELECT r.title, min(other) AS group_title, count(DISTINCT other) AS group_titles,
       count(DISTINCT id) AS group_runs
FROM reached r JOIN carried c ON c.title = r.other
GROUP BY r.title
"""


def _unique_key_check(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, id AS row_id, 'unique' AS rule, '{key}' AS key_columns
FROM {table} QUALIFY count(*) OVER (PARTITION BY {key}) > 1"""


def _foreign_key_check(
    table: str, column: str, parent_table: str, parent_key: str = "id"
) -> str:
    return f"""
SELECT '{table}', id, 'foreign', '{column}' FROM {table}
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key} FROM {parent_table})"""


STAR_KEY_VIOLATIONS = "\nUNION ALL".join(
    [
        _unique_key_check("dim_dates", "date_value"),
        _unique_key_check("dim_distributors", "distributor"),
        _unique_key_check("dim_movies_reviewers", "reviewer"),
        _unique_key_check("dim_reviews_results", "movie_id,reviewer_id"),
        _unique_key_check("fact_revenues", "movie_id,date_id"),
        _foreign_key_check("dim_reviews_results", "movie_id", "dim_movies"),
        _foreign_key_check(
            "dim_reviews_results", "reviewer_id", "dim_movies_reviewers"
        ),
        _foreign_key_check("fact_revenues", "movie_id", "dim_movies"),
        _foreign_key_check("fact_revenues", "distributor_id", "dim_distributors"),
        _foreign_key_check("fact_revenues", "date_id", "dim_dates", "date_value"),
        _foreign_key_check(
            "dim_movies", "start_year_date_id", "dim_dates", "date_value"
        ),
        _foreign_key_check("dim_movies", "end_year_date_id", "dim_dates", "date_value"),
        _foreign_key_check("dim_movies", "release_date_id", "dim_dates", "date_value"),
        _foreign_key_check(
            "dim_movies", "dvd_release_date_id", "dim_dates", "date_value"
        ),
    ]
)

STALE_FACTS = """
WITH last_rows AS (
    SELECT * FROM revenue_changes
    WHERE change_action IN ('INSERT', 'DELETE')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, revenue_date, title ORDER BY refreshed_at DESC, change_action DESC)
),
withdrawn AS (
    SELECT title, revenue_date AS date_id, max(refreshed_at) AS withdrawn_at
    FROM last_rows
    GROUP BY ALL
    HAVING bool_and(change_action = 'DELETE')
)
SELECT f.id AS fact_id, title, date_id, revenue, withdrawn_at
FROM fact_revenues f JOIN dim_movies m ON m.id = f.movie_id JOIN withdrawn USING (title, date_id)
"""

WITHDRAWN_SCORES = f"""
WITH {CHANGED_DOCUMENTS},
newest AS (
    SELECT * FROM changed_documents
    QUALIFY refreshed_at = max(refreshed_at) OVER (PARTITION BY title) AND json_type(doc) = 'OBJECT'
),
{ratings_ctes("newest")}
SELECT s.id AS score_id, title, reviewer, s.score_percent, newest.refreshed_at
FROM dim_reviews_results s
JOIN dim_movies m ON m.id = s.movie_id
JOIN dim_movies_reviewers r ON r.id = s.reviewer_id
JOIN newest USING (title)
ANTI JOIN scores USING (title, reviewer)
"""

GROSS_DIFFERENCES = """
WITH pictures AS (
    SELECT imdb_id, count(DISTINCT m.id) AS titles, max(boxoffice) AS claimed,
           sum(revenue)::BIGINT AS summed, summed - claimed AS difference
    FROM dim_movies m LEFT JOIN fact_revenues f ON f.movie_id = m.id
    WHERE imdb_id <> 'N/A'
    GROUP BY imdb_id
)
SELECT *, CASE WHEN summed IS NULL THEN 'no_facts' WHEN claimed IS NULL THEN 'no_claim'
               WHEN 20 * abs(difference) <= claimed THEN 'close'
               WHEN difference < 0 THEN 'under' ELSE 'over' END AS status
FROM pictures
"""

HEAVY_HITTERS = """
SELECT column_name, key_value, count(*) AS approx_rows
FROM (SELECT unnest(['title', 'distributor']) AS column_name,
             unnest([title, distributor]) AS key_value
      FROM raw_revenues_per_day)
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_revenues_per_day)
"""

EXACT_DISTINCT_TITLES = """
SELECT distributor, date_trunc('month', stg_created_date)::DATE AS month_start,
       count(*) AS landed_rows, count(DISTINCT title) AS titles
FROM raw_revenues_per_day
GROUP BY CUBE (distributor, month_start)
"""
