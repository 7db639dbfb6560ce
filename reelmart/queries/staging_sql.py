"""DuckDB reference SQL for the staging queries, excluding raw JSON payloads."""

from reelmart.queries.shared_sql import (
    DOCUMENTS,
    FILM_ATTRIBUTES,
    JOINED_LISTS,
    LATEST_REVENUES,
    VOTES,
    ratings_ctes,
)

STAGED_REVENUES = (
    f"WITH {LATEST_REVENUES} SELECT * EXCLUDE (versions_seen) FROM latest_revenues"
)

REVENUES_WITH_VERSIONS = f"""
WITH {LATEST_REVENUES} SELECT * EXCLUDE (stg_created_date) FROM latest_revenues
"""

STAGED_DETAILS = f"""
WITH {DOCUMENTS}
SELECT title, source_name, source_modified_date, array_position, doc ->> 'Title' AS full_title,
       doc ->> 'imdbVotes' AS imdb_votes
FROM latest_documents
"""

DETAILS_WITH_VERSIONS = f"""
WITH {DOCUMENTS}
SELECT title, source_name, source_modified_date, doc ->> 'Title' AS full_title,
       doc ->> 'imdbVotes' AS imdb_votes, versions_seen
FROM latest_documents
"""

CLEANED_DETAILS = f"""
WITH {DOCUMENTS},
typed AS (
    SELECT title, {FILM_ATTRIBUTES}, CASE WHEN NOT is_series THEN {VOTES} END AS imdb_votes
    FROM latest_documents
),
joined AS (SELECT * REPLACE ({JOINED_LISTS}) FROM typed)
SELECT * RENAME (start_year_date_id AS start_year_date, end_year_date_id AS end_year_date,
                 release_date_id AS release_date, dvd_release_date_id AS dvd_release_date)
FROM joined
"""

NORMALIZED_RATINGS = f"""
WITH {DOCUMENTS}, {ratings_ctes("latest_documents")},
scaled AS (
    SELECT *, [try(part::DECIMAL(28, 9) * 1000000000)::HUGEINT FOR part IN parts] AS billionths
    FROM ratings
)
SELECT title, entry, reviewer, raw_value, score_percent,
       coalesce(try_cast(billionths[1] * 100 // nullif(billionths[2], 0) AS BIGINT), score_percent)
           AS exact_percent
FROM scaled
"""

DAILY_TOTALS = f"""
WITH {LATEST_REVENUES}
SELECT revenue_date, distributor, count(*) AS runs, sum(revenue)::BIGINT AS total_revenue,
       sum(theaters)::BIGINT AS total_theaters
FROM latest_revenues
GROUP BY ALL
"""

ROLLED_BACK_REVENUES = f"""
WITH {LATEST_REVENUES},
remaining AS (
    SELECT DISTINCT ON (id, revenue_date) * EXCLUDE (stg_created_date) FROM raw_revenues_per_day
    WHERE date_trunc('month', stg_created_date) <> '2024-03-01'
    ORDER BY source_modified_date DESC, source_name DESC, title DESC, revenue DESC, theaters DESC,
             distributor DESC
)
SELECT id, revenue_date, r.title, r.revenue, r.theaters, r.distributor, r.source_name,
       r.source_modified_date,
       CASE WHEN r.title IS NULL THEN 'removed'
            WHEN (r.title, r.revenue, r.theaters, r.distributor, r.source_name)
               = (l.title, l.revenue, l.theaters, l.distributor, l.source_name)
             AND r.source_modified_date = l.source_modified_date THEN 'kept'
            ELSE 'reverted' END AS outcome
FROM latest_revenues l LEFT JOIN remaining r USING (id, revenue_date)
"""
