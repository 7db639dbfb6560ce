"""DuckDB queries for the expected star schema load results. New rows' unspecified ids are null."""

from reelmart.queries.shared_sql import (
    CHANGED_DOCUMENTS,
    CHANGED_REVENUES,
    DOCUMENTS,
    FILM_ATTRIBUTES,
    IS_VALID_DOCUMENT,
    JOINED_LISTS,
    LATEST_REVENUES,
    ratings_ctes,
)

_RUN_AT = "TIMESTAMP '2023-07-01'"


def _with_new_members(dimension: str, member_column: str) -> str:
    return f"""
SELECT id, {member_column}, created_date, updated_date FROM {dimension}
UNION ALL
SELECT DISTINCT NULL::BIGINT, {member_column}, {_RUN_AT}, {_RUN_AT}
FROM candidates ANTI JOIN {dimension} USING ({member_column})
WHERE {member_column} IS NOT NULL"""


LOADED_DATES = f"""
WITH {CHANGED_DOCUMENTS},
candidates AS (
    SELECT revenue_date AS date_value FROM revenue_changes WHERE change_action = 'INSERT'
    UNION ALL
    SELECT unnest([release_date_id, dvd_release_date_id, start_year_date_id, end_year_date_id])
    FROM (SELECT {FILM_ATTRIBUTES} FROM changed_documents)
)
{_with_new_members("dim_dates", "date_value")}
"""

LOADED_DISTRIBUTORS = f"""
WITH candidates AS (
    SELECT distributor FROM revenue_changes WHERE change_action = 'INSERT' AND distributor <> '-'
)
{_with_new_members("dim_distributors", "distributor")}
"""

LOADED_REVIEWERS = f"""
WITH {CHANGED_DOCUMENTS}, {ratings_ctes("changed_documents")},
candidates AS (SELECT reviewer FROM ratings WHERE length(reviewer) <= 255 UNION SELECT 'IMDb')
{_with_new_members("dim_movies_reviewers", "reviewer")}
"""

LOADED_MOVIES = f"""
WITH {CHANGED_DOCUMENTS},
writes AS (
    SELECT * FROM storable_documents
    QUALIFY is_update OR (title NOT IN (SELECT title FROM dim_movies)
                          AND refreshed_at = min(refreshed_at) OVER (PARTITION BY title))
),
written AS (
    SELECT title, {FILM_ATTRIBUTES} FROM writes
    QUALIFY refreshed_at = max(refreshed_at) OVER (PARTITION BY title)
),
films AS (
    SELECT m.id, w.*, coalesce(m.created_date, {_RUN_AT}) AS created_date, {_RUN_AT} AS updated_date
    FROM written w LEFT JOIN dim_movies m ON m.title = w.title
    UNION ALL BY NAME
    SELECT * FROM dim_movies ANTI JOIN written USING (title)
)
SELECT * REPLACE ({JOINED_LISTS}) FROM films
"""

FILM_CHANGES = f"""
WITH new_images AS (SELECT * EXCLUDE (created_date, updated_date) FROM ({LOADED_MOVIES})),
old_images AS (
    SELECT * EXCLUDE (created_date, updated_date) REPLACE ({JOINED_LISTS}) FROM dim_movies
)
SELECT * EXCLUDE (id), id IS NOT NULL AS is_update
FROM (
    SELECT *, 'DELETE' AS change_action FROM (FROM old_images EXCEPT FROM new_images)
    UNION ALL
    SELECT *, 'INSERT' FROM (FROM new_images EXCEPT FROM old_images)
)
"""

QUARANTINED_DETAILS = f"""
WITH {CHANGED_DOCUMENTS}, {ratings_ctes("changed_documents")},
checks AS (
    SELECT title, refreshed_at,
           unnest(['title', 'full_title', 'rated', 'imdb_id', 'production']) AS column_name,
           unnest([title, doc ->> 'Title', doc ->> 'Rated', doc ->> 'imdbID', doc ->> 'Production'])
               AS text,
           unnest([200, 200, 10, 50, 200]) AS longest
    FROM changed_documents
    UNION ALL
    SELECT title, refreshed_at, 'reviewer', reviewer, 255 FROM ratings
)
SELECT DISTINCT title, refreshed_at, column_name,
       CASE WHEN text IS NULL THEN 'missing' ELSE 'too_long' END AS problem
FROM checks
WHERE length(text) > longest OR text IS NULL AND column_name IN ('title', 'full_title', 'reviewer')
"""

RESOLVED_DATES = f"""
WITH {CHANGED_DOCUMENTS},
stated AS (
    SELECT title, refreshed_at, (SELECT list(date_value) FROM dim_dates) AS calendar,
           [release_date_id, dvd_release_date_id, start_year_date_id, end_year_date_id] AS dates
    FROM (SELECT title, refreshed_at, {FILM_ATTRIBUTES} FROM changed_documents)
    WHERE title IS NOT NULL
),
resolved AS (SELECT *, [CASE WHEN d IN calendar THEN d END FOR d IN dates] AS known FROM stated)
SELECT title, refreshed_at, known[1] AS release_date_id, known[2] AS dvd_release_date_id,
       known[3] AS start_year_date_id, known[4] AS end_year_date_id,
       (list_count(dates) - list_count(known))::INT AS unresolved
FROM resolved
"""

LOADED_SCORES = f"""
WITH {CHANGED_DOCUMENTS}, {ratings_ctes("changed_documents")},
keyed AS (
    SELECT m.id AS movie_id, reviewer, score_percent, refreshed_at, is_update,
           (SELECT min(id) FROM dim_movies_reviewers r WHERE r.reviewer = s.reviewer) AS reviewer_id
    FROM scores s JOIN dim_movies m USING (title)
    WHERE length(reviewer) <= 255
    QUALIFY entry = max(entry) OVER (PARTITION BY title, refreshed_at, reviewer)
),
writes AS (
    SELECT k.*, s.id, s.created_date
    FROM keyed k LEFT JOIN dim_reviews_results s USING (movie_id, reviewer_id)
    QUALIFY is_update OR s.id IS NULL
        AND refreshed_at = min(refreshed_at) OVER (PARTITION BY k.movie_id, reviewer)
)
SELECT id, movie_id, reviewer, score_percent, coalesce(created_date, {_RUN_AT}) AS created_date,
       {_RUN_AT} AS updated_date
FROM writes
QUALIFY refreshed_at = max(refreshed_at) OVER (PARTITION BY movie_id, reviewer)
UNION ALL
SELECT s.id, movie_id, reviewer, score_percent, s.created_date, s.updated_date
FROM dim_reviews_results s ANTI JOIN writes USING (id)
LEFT JOIN dim_movies_reviewers r ON r.id = s.reviewer_id
"""

_MERGED_FACTS = f"""
stored_facts AS (
    SELECT f.*, m.title, d.distributor
    FROM fact_revenues f
    LEFT JOIN dim_movies m ON m.id = f.movie_id
    LEFT JOIN dim_distributors d ON d.id = f.distributor_id
),
merged_facts AS (
    SELECT f.id, coalesce(f.movie_id, c.movie_id) AS movie_id, coalesce(f.title, c.title) AS title,
           coalesce(f.date_id, c.revenue_date) AS date_id,
           if(c.title IS NULL, f.distributor, nullif(c.distributor, '-')) AS distributor,
           coalesce(c.revenue, f.revenue) AS revenue,
           coalesce(c.theaters, f.theaters_number) AS theaters_number,
           coalesce(f.created_date, {_RUN_AT}) AS created_date,
           if(c.title IS NULL, f.updated_date, {_RUN_AT}) AS updated_date
    FROM stored_facts f
    FULL JOIN (FROM changed_revenues JOIN films USING (title)) c
      ON c.title = f.title AND c.revenue_date = f.date_id
)"""

_ALL_FILMS = """
films AS (
    SELECT title, id AS movie_id FROM dim_movies
    UNION SELECT title, NULL FROM storable_documents ANTI JOIN dim_movies USING (title)
)"""

LOADED_FACTS = f"""
WITH {CHANGED_REVENUES}, films AS (SELECT title, id AS movie_id FROM dim_movies), {_MERGED_FACTS}
SELECT * EXCLUDE (title) FROM merged_facts
"""

FILM_SUMMARIES = f"""
WITH {CHANGED_REVENUES}, {CHANGED_DOCUMENTS}, {ratings_ctes("storable_documents")}, {_ALL_FILMS},
{_MERGED_FACTS},
reviews AS (
    SELECT title, reviewer FROM scores
    UNION
    SELECT title, reviewer
    FROM dim_reviews_results s
    JOIN dim_movies m ON m.id = s.movie_id
    JOIN dim_movies_reviewers r ON r.id = s.reviewer_id
)
SELECT films.title, films.movie_id IS NULL AS is_new,
       (SELECT count(*) FROM reviews r WHERE r.title = films.title) AS reviewer_count,
       count(revenue) AS fact_rows, coalesce(sum(revenue), 0)::BIGINT AS total_revenue
FROM films LEFT JOIN merged_facts f ON f.title = films.title
GROUP BY films.title, films.movie_id
"""

PARKED_TITLES = f"""
WITH {CHANGED_REVENUES}, {CHANGED_DOCUMENTS}, {_ALL_FILMS}
SELECT title, count(*) AS parked_rows, sum(revenue)::BIGINT AS parked_revenue,
       CASE WHEN title IN (SELECT title FROM changed_documents) THEN 'quarantined'
            ELSE 'no_document' END AS reason
FROM changed_revenues ANTI JOIN films USING (title)
GROUP BY title
"""

FACTS_WITH_FILMS = f"""
WITH {CHANGED_REVENUES}, {CHANGED_DOCUMENTS}, {_ALL_FILMS}, {_MERGED_FACTS}
SELECT title, date_id, distributor, revenue, theaters_number
FROM merged_facts
WHERE title IS NOT NULL
"""

FACTS_SET_BY_STAGING = f"""
WITH {LATEST_REVENUES}, {DOCUMENTS},
winners AS (
    SELECT DISTINCT ON (title, revenue_date) * FROM latest_revenues
    WHERE title IN (
        SELECT title FROM dim_movies UNION SELECT title FROM latest_documents WHERE {IS_VALID_DOCUMENT})
    ORDER BY source_modified_date DESC, source_name DESC, id DESC
)
SELECT title, revenue_date AS date_id, nullif(distributor, '-') AS distributor, w.revenue,
       theaters AS theaters_number
FROM winners w
LEFT JOIN (SELECT title, min(id) AS movie_id FROM dim_movies GROUP BY title) m USING (title)
LEFT JOIN fact_revenues f ON f.movie_id = m.movie_id AND f.date_id = w.revenue_date
"""

REPAIR_OUTCOMES = """
WITH members AS (
    SELECT 'dim_dates' AS table_name, id, min(id) OVER (PARTITION BY date_value) AS survivor_id
    FROM dim_dates
    UNION ALL
    SELECT 'dim_distributors', id, min(id) OVER (PARTITION BY distributor) FROM dim_distributors
    UNION ALL
    SELECT 'dim_movies_reviewers', id, min(id) OVER (PARTITION BY reviewer)
    FROM dim_movies_reviewers
),
referring AS (
    SELECT 'fact_revenues' AS table_name, f.id, updated_date, movie_id, date_id::VARCHAR AS per,
           distributor_id AS old_member, survivor_id AS new_member,
           movie_id NOT IN (SELECT id FROM dim_movies) AS is_orphan
    FROM fact_revenues f
    LEFT JOIN members m ON table_name = 'dim_distributors' AND m.id = distributor_id
    UNION ALL
    SELECT 'dim_reviews_results', s.id, updated_date, movie_id, survivor_id::VARCHAR, reviewer_id,
           survivor_id, movie_id NOT IN (SELECT id FROM dim_movies) OR survivor_id IS NULL
    FROM dim_reviews_results s
    LEFT JOIN members m ON table_name = 'dim_movies_reviewers' AND m.id = reviewer_id
),
grouped AS (
    SELECT *, arg_max(id, (updated_date, id)) OVER (PARTITION BY table_name, movie_id, per) AS best
    FROM referring
    WHERE NOT is_orphan
)
SELECT table_name, id AS row_id, if(id = survivor_id, 'kept', 'duplicate') AS outcome, survivor_id,
       NULL::BIGINT AS member_id
FROM members
UNION ALL SELECT table_name, id, 'orphan', NULL, NULL FROM referring WHERE is_orphan
UNION ALL SELECT table_name, id, 'duplicate', best, NULL FROM grouped WHERE id <> best
UNION ALL
SELECT table_name, id, if(old_member IS DISTINCT FROM new_member, 'repointed', 'kept'), id,
       new_member
FROM grouped
WHERE id = best
"""
