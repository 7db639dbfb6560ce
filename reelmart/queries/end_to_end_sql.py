"""DuckDB reference query for the title mart of a warehouse built only from source files."""

from reelmart.queries.shared_sql import (
    CSV_RECORDS,
    DOCUMENTS,
    IS_VALID_DOCUMENT,
    LOOKUP_HITS,
)

_NEWEST_FIRST = (
    "source_modified_date DESC, source_name DESC, id DESC, title DESC, revenue DESC"
)

TITLE_MART_FROM_FILES = f"""
WITH {CSV_RECORDS}, {DOCUMENTS}, {LOOKUP_HITS},
staged AS (
    SELECT * FROM csv_records
    WHERE column_name IS NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id, revenue_date ORDER BY {_NEWEST_FIRST})
),
facts AS (
    SELECT * FROM staged
    QUALIFY 1 = row_number() OVER (PARTITION BY title, revenue_date ORDER BY {_NEWEST_FIRST})
),
films AS (
    SELECT title
    FROM (SELECT title, doc FROM latest_documents
          UNION ALL SELECT title, doc FROM hits ANTI JOIN documents USING (title))
    WHERE {IS_VALID_DOCUMENT}
)
SELECT title, count(*) AS fact_rows, sum(revenue)::BIGINT AS total_revenue
FROM facts JOIN films USING (title)
GROUP BY title
"""
