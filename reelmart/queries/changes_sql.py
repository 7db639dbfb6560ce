"""DuckDB reference queries for the change feed jobs."""

from reelmart.queries.shared_sql import CHANGED_REVENUES, DOCUMENTS, LATEST_REVENUES

_IMAGE_COLUMNS = "id, revenue_date, title, revenue, theaters, distributor, source_name, source_modified_date"

_SNAPSHOT_DIFF = """
SELECT *, count(*) OVER (PARTITION BY id, revenue_date) = 2 AS is_update
FROM (
    SELECT *, 'DELETE' AS change_action FROM (FROM old_images EXCEPT FROM new_images)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM new_images EXCEPT FROM old_images)
)"""

REVENUE_CHANGES = f"""
WITH {LATEST_REVENUES},
old_images AS (
    SELECT {_IMAGE_COLUMNS} FROM raw_revenues_per_day
    WHERE stg_created_date < TIMESTAMP '2024-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, revenue_date
        ORDER BY source_modified_date DESC, source_name DESC, title DESC, revenue DESC,
                 theaters DESC, distributor DESC)
),
new_images AS (SELECT {_IMAGE_COLUMNS} FROM latest_revenues)
{_SNAPSHOT_DIFF}
"""

DETAIL_CHANGES = f"""
WITH {DOCUMENTS},
old_documents AS (
    SELECT * FROM documents
    WHERE arrived_at < TIMESTAMP '2024-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY title
        ORDER BY source_modified_date DESC, source_name DESC, array_position DESC)
),
images AS (
    SELECT title, source_name, source_modified_date, change_action,
           list_sort(list((node.fullkey, node.type, node.atom::VARCHAR))) AS content
    FROM (SELECT *, 'DELETE' AS change_action FROM old_documents
          UNION ALL BY NAME SELECT *, 'INSERT' AS change_action FROM latest_documents),
         json_tree(doc) node
    GROUP BY ALL
)
SELECT * EXCLUDE (content), count(*) OVER film = 2 AS is_update,
       count(DISTINCT content) OVER film = count(*) OVER film AS content_changed
FROM images
WINDOW film AS (PARTITION BY title)
QUALIFY count(DISTINCT source_name) OVER film = count(*) OVER film
"""

NET_CHANGES = f"""
WITH steps AS (
    SELECT *, count(*) OVER (PARTITION BY id, revenue_date) AS last_step,
           row_number() OVER (
               PARTITION BY id, revenue_date ORDER BY refreshed_at, change_action) AS step
    FROM revenue_changes
    WHERE change_action IN ('INSERT', 'DELETE')
),
old_images AS (SELECT {_IMAGE_COLUMNS} FROM steps WHERE step = 1 AND change_action = 'DELETE'),
new_images AS (SELECT {_IMAGE_COLUMNS} FROM steps WHERE step = last_step AND change_action = 'INSERT')
{_SNAPSHOT_DIFF}
"""

CONSUMED_CHANGES = """
SELECT consumer, refreshed_at,
       CASE WHEN consumer = 'facts' AND refreshed_at < TIMESTAMP '2023-04-01' THEN 1 ELSE 2 END
           AS after_delivery,
       count(*) FILTER (change_action = 'INSERT') AS inserts,
       count(*) FILTER (change_action = 'DELETE') AS deletes,
       sum(CASE change_action WHEN 'INSERT' THEN revenue WHEN 'DELETE' THEN -revenue ELSE 0 END)
           ::BIGINT AS net_revenue
FROM (SELECT *, unnest(['facts', 'dates', 'distributors']) AS consumer FROM revenue_changes)
GROUP BY ALL
"""

RELEASE_STATUSES = f"""
WITH {CHANGED_REVENUES},
known AS (
    SELECT title, min(known_at) AS known_at
    FROM (SELECT title, TIMESTAMP '-infinity' AS known_at FROM dim_movies
          UNION ALL SELECT title, refreshed_at FROM detail_changes WHERE change_action = 'INSERT')
    GROUP BY title
)
SELECT title, revenue_date, revenue,
       CASE WHEN known_at <= refreshed_at THEN 'direct'
            WHEN known_at > refreshed_at THEN 'replayed' ELSE 'parked' END AS status,
       CASE WHEN known_at <= refreshed_at THEN refreshed_at ELSE known_at END AS released_at
FROM changed_revenues LEFT JOIN known USING (title)
"""
