"""DuckDB reference queries for the lookup jobs, excluding free-text columns."""

from reelmart.queries.shared_sql import DOCUMENTS, LATEST_REVENUES, LOOKUP_HITS

_UNKNOWN_CHANGED_TITLES = """
wanted AS (
    SELECT title FROM revenue_changes WHERE change_action = 'INSERT'
    EXCEPT SELECT title FROM dim_movies
    EXCEPT SELECT title FROM detail_changes WHERE change_action = 'INSERT'
)"""

LOOKUP_QUEUE = f"""
WITH {_UNKNOWN_CHANGED_TITLES}
SELECT (row_number() OVER (ORDER BY title))::INT AS queue_position, title
FROM wanted
QUALIFY queue_position <= 100
"""

FETCHED_TITLES = f"""
WITH {_UNKNOWN_CHANGED_TITLES}, {LOOKUP_HITS}
SELECT title, CASE WHEN doc IS NULL THEN 'failed' ELSE 'loaded' END AS status,
       doc ->> 'Title' AS full_title, doc ->> 'imdbID' AS imdb_id
FROM wanted LEFT JOIN hits USING (title)
"""

COMPLETED_DETAILS = f"""
WITH {LATEST_REVENUES}, {DOCUMENTS}, {LOOKUP_HITS}
SELECT title, origin, doc ->> 'Title' AS full_title, doc ->> 'imdbID' AS imdb_id
FROM (
    SELECT title, doc, 'stored' AS origin FROM latest_documents
    UNION ALL
    SELECT title, doc, 'fetched'
    FROM hits SEMI JOIN latest_revenues USING (title) ANTI JOIN documents USING (title)
)
"""

BUDGETED_LOOKUPS = f"""
WITH {DOCUMENTS}, {LOOKUP_HITS},
wanted AS (SELECT title FROM raw_revenues_per_day EXCEPT SELECT title FROM documents),
tried AS (
    SELECT title, doc, count(*) FILTER (doc IS NULL) OVER (
        ORDER BY title ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS failures_before
    FROM wanted LEFT JOIN hits USING (title)
)
SELECT title,
       CASE WHEN failures_before > 5 THEN 'skipped' WHEN doc IS NULL THEN 'failed' ELSE 'hit' END
           AS status,
       CASE WHEN status = 'hit' THEN doc ->> 'imdbID' END AS imdb_id
FROM tried
"""

REQUEST_LOG = """
WITH landed AS (
    SELECT source_name, title, date_trunc('hour', stg_created_date) AS hour_start,
           stg_created_date = min(stg_created_date) OVER (PARTITION BY title)
               AND title NOT IN (SELECT title FROM dim_movies) AS is_new
    FROM raw_revenues_per_day
)
SELECT hour_start, count(*) AS landed_rows, count(DISTINCT source_name) AS files,
       count(DISTINCT title) FILTER (is_new) AS new_titles
FROM landed
GROUP BY hour_start
"""


def _request_cte(number: int, titles_sql: str, max_failures: str) -> str:
    return f"""
request_{number} AS (
    SELECT {number} AS request_number, title,
           CASE WHEN count(*) FILTER (doc IS NULL) OVER earlier > {max_failures} THEN 'skipped'
                WHEN doc IS NULL THEN 'failed' ELSE 'hit' END AS status, doc
    FROM (({titles_sql}) EXCEPT SELECT title FROM documents) LEFT JOIN hits USING (title)
    WINDOW earlier AS (ORDER BY title ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


SERVED_REQUESTS = f"""
WITH {LATEST_REVENUES}, {DOCUMENTS}, {LOOKUP_HITS},
first_staged AS (
    SELECT DISTINCT ON (id, revenue_date) * EXCLUDE (stg_created_date) FROM raw_revenues_per_day
    WHERE stg_created_date < '2024-07-01'
    ORDER BY source_modified_date DESC, source_name DESC, title DESC, revenue DESC, theaters DESC,
             distributor DESC
),
changed AS (
    SELECT * EXCLUDE (stg_created_date, versions_seen) FROM latest_revenues EXCEPT FROM first_staged
),
{_request_cte(1, "SELECT title FROM first_staged", "5")},
second_titles AS (
    (SELECT title FROM changed UNION SELECT title FROM request_1 WHERE status = 'skipped')
    EXCEPT SELECT title FROM request_1 WHERE status = 'hit'
),
{_request_cte(2, "FROM second_titles", "5")},
third_titles AS (
    (SELECT title FROM latest_revenues UNION SELECT title FROM request_2 WHERE status = 'skipped')
    EXCEPT SELECT title FROM (FROM request_1 UNION ALL FROM request_2) WHERE status = 'hit'
),
{_request_cte(3, "FROM third_titles", "NULL")}
SELECT request_number, title, status, if(status = 'hit', doc ->> 'imdbID', NULL) AS imdb_id
FROM (FROM request_1 UNION ALL FROM request_2 UNION ALL FROM request_3)
"""
