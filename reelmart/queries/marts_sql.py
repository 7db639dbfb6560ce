"""DuckDB reference SQL for the mart queries."""

from reelmart.queries.shared_sql import (
    CHANGED_DOCUMENTS,
    DOCUMENTS,
    FILM_ATTRIBUTES,
    FILM_FACTS,
    LATEST_REVENUES,
    marts_cte,
)
from reelmart.queries.star_sql import LOADED_FACTS

_STORED_MARTS = f"WITH {FILM_FACTS}, {marts_cte('film_facts')}"


def _mart_sql(factor: str, label_type: str = "VARCHAR") -> str:
    return f"""{_STORED_MARTS}
SELECT try_cast(label AS {label_type}) AS {factor}, total_revenue
FROM marts
WHERE factor = '{factor}'
"""


ACTOR_MART = _mart_sql("actor")
COUNTRY_MART = _mart_sql("country")
DIRECTOR_MART = _mart_sql("director")
GENRE_MART = _mart_sql("genre")
WRITER_MART = _mart_sql("writer")
TITLE_MART = _mart_sql("title")
MONTH_MART = _mart_sql("release_month")
YEAR_MART = _mart_sql("release_year", "BIGINT")
AGE_RATING_MART = _mart_sql("rated")
ALL_MARTS = f"{_STORED_MARTS} SELECT * FROM marts"

_RANKED = f"""{_STORED_MARTS}
SELECT factor, (row_number() OVER (
           PARTITION BY factor ORDER BY total_revenue DESC, label NULLS LAST))::INT AS rank,
       label, total_revenue
FROM marts"""

TOP_RANKINGS = f"""{_RANKED}
WHERE factor NOT IN ('release_month', 'release_year', 'rated')
QUALIFY rank <= 25
"""

FULL_RANKINGS = f"{_RANKED} WHERE factor IN ('release_month', 'release_year', 'rated')"

TOP_GENRES = f"""
WITH {LATEST_REVENUES}, {DOCUMENTS},
shares AS (
    SELECT unnest(string_split(nullif(doc ->> 'Genre', 'N/A'), ', ')) AS genre, revenue
    FROM latest_revenues JOIN latest_documents USING (title)
)
SELECT (row_number() OVER (ORDER BY sum(revenue) DESC, genre))::INT AS rank, genre,
       sum(revenue)::BIGINT AS total_revenue
FROM shares
GROUP BY genre
QUALIFY rank <= 25
"""

REFRESHED_MARTS = f"""
WITH final_facts AS (
    SELECT m.*, revenue FROM ({LOADED_FACTS}) f JOIN dim_movies m ON m.id = f.movie_id
),
{marts_cte("final_facts")}
SELECT * FROM marts
"""

RELABELLED_MARTS = f"""
WITH {CHANGED_DOCUMENTS}, {FILM_FACTS},
updates AS (
    SELECT title, {FILM_ATTRIBUTES} FROM storable_documents
    WHERE is_update
    QUALIFY refreshed_at = max(refreshed_at) OVER (PARTITION BY title)
),
final_facts AS (
    SELECT updates.*, revenue FROM film_facts JOIN updates USING (title)
    UNION ALL BY NAME
    SELECT * FROM film_facts ANTI JOIN updates USING (title)
),
{marts_cte("final_facts")}
SELECT * FROM marts WHERE factor NOT IN ('title', 'release_month', 'release_year')
"""

PARTLY_REBUILT_MARTS = f"""
WITH {FILM_FACTS},
early_facts AS (SELECT * FROM film_facts WHERE created_date < '2022-01-01'),
{marts_cte("early_facts")}
SELECT factor, label, 1 AS build_number, total_revenue
FROM marts
WHERE factor NOT IN ('genre', 'release_year')
UNION ALL
SELECT factor, label, if(factor = 'genre', 2, 3), total_revenue
FROM ({ALL_MARTS})
WHERE factor IN ('genre', 'release_year')
"""
