"""Shared CTEs for the DuckDB reference SQL that tests compare the Spark queries against.

The SQL prioritizes readability over speed and deliberately takes a different approach from the Spark code.
"""

CSV_RECORDS = r"""
csv_lines AS (
    SELECT source_name, source_modified_date, arrived_at,
           regexp_replace(unnest(lines), '\r$', '') AS line,
           generate_subscripts(lines, 1) AS line_number
    FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM revenue_files)
),
csv_fields AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY line_number) AS row_number,
           [CASE WHEN value NOT IN ('', 'NULL', 'null') THEN value END FOR value IN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(
                   regexp_extract(line || ',', '^(("([^"]|"")*"|[^",][^,]*|),)*'),
                   '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
           ]] AS f
    FROM csv_lines
    WHERE line_number > 1 AND line <> ''
),
csv_typed AS (
    SELECT * EXCLUDE (f),
           CASE WHEN length(f[1]) <= 36 THEN f[1] END AS id,
           CASE WHEN f[2] SIMILAR TO '\d{4}-\d\d-\d\d' AND f[2] >= '0001'
                THEN try_cast(f[2] AS DATE) END AS revenue_date,
           CASE WHEN length(f[3]) <= 200 THEN f[3] END AS title,
           CASE WHEN f[4] SIMILAR TO '[+-]?\d+' THEN try_cast(f[4] AS BIGINT) END AS revenue,
           CASE WHEN f[5] SIMILAR TO '[+-]?\d+' THEN try_cast(f[5] AS BIGINT) END AS theaters,
           CASE WHEN length(f[6]) <= 100 THEN f[6] END AS distributor
    FROM csv_fields
),
csv_records AS (
    SELECT *, CASE WHEN id IS NULL THEN 'id'
                   WHEN revenue_date IS NULL THEN 'revenue_date'
                   WHEN title IS NULL THEN 'title'
                   WHEN revenue IS NULL THEN 'revenue'
                   WHEN theaters IS NULL THEN 'theaters'
                   WHEN distributor IS NULL THEN 'distributor' END AS column_name
    FROM csv_typed
)"""

LATEST_REVENUES = """
latest_revenues AS (
    SELECT *, count(*) OVER (PARTITION BY id, revenue_date) AS versions_seen
    FROM raw_revenues_per_day
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, revenue_date
        ORDER BY source_modified_date DESC, source_name DESC, title DESC, revenue DESC,
                 theaters DESC, distributor DESC, stg_created_date DESC)
)"""

DOCUMENTS = """
elements AS (
    SELECT source_name, source_modified_date, arrived_at, unnest(items) AS doc,
           (generate_subscripts(items, 1) - 1)::INT AS array_position
    FROM (SELECT *, json_extract(try_cast(file_text AS JSON), '$[*]') AS items
          FROM movie_detail_files)
),
documents AS (
    SELECT *, doc ->> 'APICallTitle' AS title
    FROM elements
    WHERE json_type(doc, '$.APICallTitle') = 'VARCHAR'
),
latest_documents AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS versions_seen
    FROM documents
    QUALIFY 1 = row_number() OVER (
        PARTITION BY title
        ORDER BY source_modified_date DESC, source_name DESC, array_position DESC)
)"""

LOOKUP_HITS = """
hits AS (
    SELECT title, doc
    FROM (SELECT title, try_cast(body AS JSON) AS doc FROM lookup_responses)
    WHERE (doc ->> 'Response') = 'True'
)"""

IS_VALID_DOCUMENT = """(
    length(title) <= 200 AND length(doc ->> 'Title') <= 200
    AND coalesce(length(doc ->> 'Production'), 0) <= 200
    AND coalesce(length(doc ->> 'imdbID'), 0) <= 50
    AND coalesce(length(doc ->> 'Rated'), 0) <= 10
)"""

CHANGED_DOCUMENTS = f"""
changed_documents AS (
    SELECT title, refreshed_at, is_update, try_cast(response AS JSON) AS doc
    FROM detail_changes
    WHERE change_action = 'INSERT'
),
storable_documents AS (SELECT * FROM changed_documents WHERE {IS_VALID_DOCUMENT})"""

CHANGED_REVENUES = """
changed_revenues AS (
    SELECT * FROM revenue_changes
    WHERE change_action = 'INSERT'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY title, revenue_date
        ORDER BY refreshed_at DESC, source_modified_date DESC, source_name DESC, id DESC)
)"""

FILM_FACTS = """
film_facts AS (
    SELECT m.* EXCLUDE (id, created_date, updated_date), f.*
    FROM fact_revenues f JOIN dim_movies m ON m.id = f.movie_id
)"""

FILM_TOTALS = """
film_totals AS (
    SELECT m.*, total
    FROM dim_movies m
    JOIN (SELECT movie_id, sum(revenue)::BIGINT AS total FROM fact_revenues GROUP BY ALL) t
      ON t.movie_id = m.id
)"""


def _parse_date_sql(key: str) -> str:
    return rf"""CASE WHEN (doc ->> '{key}') SIMILAR TO '\d\d? [A-Za-z]{{3}} \d{{4}}'
                      AND (doc ->> '{key}') NOT LIKE '%0000'
                     THEN try_strptime(doc ->> '{key}', '%d %b %Y')::DATE END"""


def _parse_year_sql(year_slice: str) -> str:
    return rf"""CASE WHEN (doc ->> 'Year') SIMILAR TO '\d{{4}}([-–](\d{{4}})?)?'
                      AND (doc ->> 'Year') NOT LIKE '%0000%'
                     THEN make_date(try_cast((doc ->> 'Year')[{year_slice}] AS INT), 1, 1) END"""


def _parse_list_sql(key: str) -> str:
    return f"string_split(nullif(doc ->> '{key}', 'N/A'), ', ')"


def _parse_amount_sql(key: str, before: str = "", after: str = "") -> str:
    pattern = rf"\s*[+-]?{before}(\d+|\d\d?\d?(,\d\d\d)+){after}\s*"
    digits = f"translate(doc ->> '{key}', '$, min', '')"
    return f"CASE WHEN (doc ->> '{key}') SIMILAR TO '{pattern}' THEN try_cast({digits} AS BIGINT) END"


# Select list that parses film attributes from a JSON column named doc.
FILM_ATTRIBUTES = f"""
    doc ->> 'Title' AS full_title,
    {_parse_year_sql("1:4")} AS start_year_date_id,
    {_parse_year_sql("6:9")} AS end_year_date_id,
    doc ->> 'Rated' AS rated,
    {_parse_date_sql("Released")} AS release_date_id,
    {_parse_amount_sql("Runtime", after="( min)?")} AS length_min,
    {_parse_list_sql("Genre")} AS genre,
    {_parse_list_sql("Director")} AS directors,
    {_parse_list_sql("Writer")} AS writers,
    {_parse_list_sql("Actors")} AS actors,
    doc ->> 'Plot' AS plot,
    {_parse_list_sql("Language")} AS languages,
    {_parse_list_sql("Country")} AS countries,
    doc ->> 'Awards' AS awards,
    doc ->> 'Poster' AS poster_url,
    doc ->> 'imdbID' AS imdb_id,
    coalesce(doc ->> 'Type', 'series') = 'series' AS is_series,
    {_parse_date_sql("DVD")} AS dvd_release_date_id,
    {_parse_amount_sql("BoxOffice", before="[$]?")} AS boxoffice,
    nullif(doc ->> 'Production', 'N/A') AS production"""

VOTES = _parse_amount_sql("imdbVotes")

JOINED_LISTS = ", ".join(
    f"if({name} IS NULL, NULL, coalesce(array_to_string({name}, '|'), '')) AS {name}"
    for name in ("genre", "directors", "writers", "actors", "languages", "countries")
)

_NUMBER_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)\s*"


def ratings_ctes(documents_table: str) -> str:
    """Build the ``ratings`` (all listed ratings) and ``scores`` (scores to store) CTEs."""
    return rf"""
rating_entries AS (
    SELECT * EXCLUDE (items), unnest(items) ->> 'Source' AS reviewer,
           unnest(items) ->> 'Value' AS raw_value, (generate_subscripts(items, 1) - 1)::INT AS entry
    FROM (SELECT *, json_extract(doc, '$.Ratings[*]') AS items FROM {documents_table})
),
rating_parts AS (
    SELECT *, try_cast(regexp_extract(raw_value, '^\s*([+-]?\d+)\s*%?\s*$', 1) AS BIGINT) AS whole,
           CASE WHEN raw_value SIMILAR TO '{_NUMBER_PATTERN}/{_NUMBER_PATTERN}'
                THEN string_split(raw_value, '/') END AS parts
    FROM rating_entries
),
ratings AS (
    SELECT *, CASE WHEN raw_value IS NOT NULL THEN coalesce(
        whole, try_cast(trunc(parts[1]::DOUBLE / nullif(parts[2]::DOUBLE, 0) * 100) AS BIGINT), -1
    ) END AS score_percent
    FROM rating_parts
),
scores AS (
    SELECT * FROM ratings WHERE reviewer IS NOT NULL AND raw_value IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'IMDb' AS reviewer, 2147483647 AS entry,
           round(try_cast(doc ->> 'imdbRating' AS DECIMAL(30, 15)) * 10)::BIGINT AS score_percent
    FROM {documents_table}
    WHERE (doc ->> 'imdbRating') SIMILAR TO '{_NUMBER_PATTERN}'
)"""


def marts_cte(facts_table: str) -> str:
    """Build the ``marts`` CTE (all nine marts) from facts already joined to film attributes."""
    return f"""
dated_facts AS (
    SELECT * FROM {facts_table} WHERE release_date_id IN (SELECT date_value FROM dim_dates)
),
labelled_facts AS (
    SELECT 'actor' AS factor, unnest(actors) AS label, revenue FROM {facts_table}
    UNION ALL SELECT 'country', unnest(countries), revenue FROM {facts_table}
    UNION ALL SELECT 'director', unnest(directors), revenue FROM {facts_table}
    UNION ALL SELECT 'genre', unnest(genre), revenue FROM {facts_table}
    UNION ALL SELECT 'writer', unnest(writers), revenue FROM {facts_table}
    UNION ALL SELECT 'title', title, revenue FROM {facts_table}
    UNION ALL SELECT 'rated', rated, revenue FROM {facts_table}
    UNION ALL SELECT 'release_month', strftime(release_date_id, '%b'), revenue FROM dated_facts
    UNION ALL SELECT 'release_year', year(release_date_id)::VARCHAR, revenue FROM dated_facts
),
marts AS (
    SELECT factor, label, CASE
               WHEN factor LIKE 'release%'
               THEN sign(sum(revenue)) * ((2 * abs(sum(revenue)) + count(*)) // (2 * count(*)))
               ELSE sum(revenue)
           END::BIGINT AS total_revenue
    FROM labelled_facts
    WHERE label IS NOT NULL OR factor = 'rated'
    GROUP BY factor, label
)"""
