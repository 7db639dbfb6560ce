"""DuckDB reference queries for the landing jobs, excluding free-text columns."""

from reelmart.queries.shared_sql import CSV_RECORDS, DOCUMENTS

ACCEPTED_RECORDS = f"""
WITH {CSV_RECORDS}
SELECT id, revenue_date, title, revenue, theaters, distributor, arrived_at AS stg_created_date,
       source_name, source_modified_date
FROM csv_records
WHERE column_name IS NULL
"""

REJECTED_RECORDS = f"""
WITH {CSV_RECORDS}
SELECT source_name, row_number, column_name, line AS rejected_record, arrived_at AS stg_created_date
FROM csv_records
WHERE column_name IS NOT NULL
"""

LOADED_DETAIL_FILES = """
SELECT source_name, source_modified_date, arrived_at AS stg_created_date,
       CASE WHEN arrived_at < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS load_run,
       CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)::BIGINT END AS element_count
FROM (SELECT *, try_cast(file_text AS JSON) AS doc FROM movie_detail_files)
WHERE doc IS NOT NULL
"""

RECENT_REJECTS = f"""
WITH {CSV_RECORDS}
SELECT source_name, row_number, column_name, arrived_at AS loaded_at
FROM csv_records
WHERE column_name IS NOT NULL
  AND arrived_at >= (SELECT max(arrived_at) FROM revenue_files) - INTERVAL 15 MINUTE
"""

FILE_OUTCOMES = f"""
WITH {CSV_RECORDS}
SELECT source_name, count(row_number) AS records, records - count(column_name) AS accepted,
       count(column_name) AS rejected,
       coalesce(sum(revenue) FILTER (column_name IS NULL), 0)::BIGINT AS accepted_revenue,
       CASE WHEN records = 0 THEN 'empty' WHEN rejected = 0 THEN 'loaded'
            WHEN rejected = records THEN 'failed' ELSE 'partial' END AS status,
       min(row_number) FILTER (column_name IS NOT NULL) AS first_error_row,
       arg_min(column_name, row_number) FILTER (column_name IS NOT NULL) AS first_error_column
FROM revenue_files LEFT JOIN csv_records USING (source_name)
GROUP BY source_name
"""

DOCUMENT_KEY_PROFILE = f"""
WITH {DOCUMENTS},
objects AS (SELECT doc FROM elements WHERE json_type(doc) = 'OBJECT'),
entries AS (
    SELECT e.key, e.type, CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS text
    FROM objects, json_each(doc) e
)
SELECT key AS json_key, count(*) AS present, (SELECT count(*) FROM objects) - count(*) AS absent,
       count(*) FILTER (type = 'NULL') AS null_values, count(*) FILTER (text = 'N/A') AS na_values,
       max(length(text))::INT AS max_length
FROM entries
GROUP BY key
"""

FEED_HEALTH = f"""
WITH {CSV_RECORDS}
SELECT time_bucket(INTERVAL 15 MINUTE, f.arrived_at) AS window_start,
       count(DISTINCT source_name) AS files, count(row_number) AS records,
       count(column_name) AS rejected, rejected / nullif(records, 0) AS reject_rate
FROM revenue_files f LEFT JOIN csv_records USING (source_name)
GROUP BY window_start
"""
