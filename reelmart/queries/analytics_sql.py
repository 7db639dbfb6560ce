"""DuckDB reference queries for the box-office reports and exactly reproducible model outputs."""

from reelmart.queries.shared_sql import FILM_FACTS, FILM_TOTALS

WIDE_FACTS = f"""
WITH {FILM_FACTS}
SELECT f.id AS fact_id, date_id, revenue, theaters_number, title, rated, genre[1] AS main_genre,
       (date_id - release_date_id)::INT AS days_since_release, distributor,
       (SELECT sum(score_percent)::DOUBLE / count(*) FROM dim_reviews_results s
        WHERE s.movie_id = f.movie_id AND score_percent BETWEEN 0 AND 100) AS mean_score
FROM film_facts f LEFT JOIN dim_distributors d ON d.id = f.distributor_id
"""

MARKET_SHARES = """
WITH monthly AS (
    SELECT date_trunc('month', date_id)::DATE AS month_start, distributor,
           count(DISTINCT movie_id) AS films, sum(revenue)::BIGINT AS total_revenue
    FROM fact_revenues f LEFT JOIN dim_distributors d ON d.id = f.distributor_id
    GROUP BY ALL
)
SELECT *, total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY month_start), 0) AS share,
       (rank() OVER (PARTITION BY month_start ORDER BY total_revenue DESC))::INT AS rank
FROM monthly
"""

WEEKLY_CHART = f"""
WITH {FILM_FACTS},
weekly AS (
    SELECT date_id - ((isodow(date_id) + 2) % 7)::INT AS week_start, title,
           sum(revenue)::BIGINT AS revenue
    FROM film_facts
    GROUP BY ALL
),
chart AS (
    SELECT *,
           (row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, title))::INT AS rank
    FROM weekly
)
SELECT c.*, p.rank AS previous_rank, p.revenue AS previous_revenue,
       (sum(c.revenue) OVER (PARTITION BY c.title ORDER BY c.week_start))::BIGINT
           AS cumulative_revenue
FROM chart c LEFT JOIN chart p ON p.title = c.title AND p.week_start = c.week_start - 7
"""

_DAILY = f"""{FILM_FACTS},
daily AS (
    SELECT title, date_id, sum(revenue)::BIGINT AS revenue,
           sum(theaters_number)::BIGINT AS theaters,
           date_id - min(date_id) OVER (PARTITION BY title) AS day
    FROM film_facts
    GROUP BY title, date_id
)"""

RUN_SUMMARIES = f"""
WITH {_DAILY}
SELECT title, min(date_id) AS first_date, max(date_id) AS last_date, count(*) AS days_reported,
       sum(revenue)::BIGINT AS total_revenue,
       (sum(revenue) FILTER (day < 7))::BIGINT AS opening_revenue,
       first(date_id ORDER BY revenue DESC, date_id) AS peak_date, max(theaters) AS max_theaters,
       CASE WHEN opening_revenue > 0 THEN total_revenue / opening_revenue END AS multiple
FROM daily
GROUP BY title
"""

TOP_TITLES = f"""
WITH {FILM_TOTALS}
SELECT genre, release_year,
       (row_number() OVER (PARTITION BY genre, release_year ORDER BY total DESC, title))::INT
           AS rank,
       title, total AS total_revenue
FROM (SELECT unnest(list_distinct(genre)) AS genre, year(release_date_id) AS release_year, title,
             total
      FROM film_totals WHERE release_date_id IS NOT NULL)
QUALIFY rank <= 5
"""

REVENUE_CUBE = f"""
WITH {FILM_TOTALS},
entries AS (
    SELECT id, total, rated, year(release_date_id) AS release_year,
           unnest(if(len(list_distinct(genre)) > 0, list_distinct(genre), [NULL])) AS genre
    FROM film_totals
),
cells AS (
    SELECT grouping(genre) = 0 AS by_genre, grouping(rated) = 0 AS by_rated,
           grouping(release_year) = 0 AS by_year, genre, rated, release_year, total
    FROM entries
    GROUP BY id, total, CUBE (genre, rated, release_year)
)
SELECT * EXCLUDE (total), count(*) AS films, sum(total)::BIGINT AS total_revenue
FROM cells
GROUP BY ALL
"""

PARTNERSHIPS = f"""
WITH {FILM_TOTALS}
SELECT director, actor, count(*) AS films, sum(total)::BIGINT AS total_revenue,
       first(title ORDER BY total DESC, title) AS best_title
FROM (SELECT *, unnest(list_distinct(actors)) AS actor
      FROM (SELECT *, unnest(list_distinct(directors)) AS director FROM film_totals))
GROUP BY director, actor
"""

_CURRENT_SCORES = """
current_scores AS (
    SELECT movie_id, reviewer, arg_max(score_percent, s.id) AS score
    FROM dim_reviews_results s JOIN dim_movies_reviewers r ON r.id = s.reviewer_id
    WHERE score_percent BETWEEN 0 AND 100
    GROUP BY ALL
)"""

REVENUE_BY_BAND = f"""
WITH {FILM_TOTALS}, {_CURRENT_SCORES}
SELECT reviewer, least(score // 10 * 10, 90)::INT AS score_band, count(*) AS films,
       sum(total)::BIGINT AS total_revenue, median(total::DOUBLE) AS median_revenue
FROM current_scores JOIN film_totals ON id = movie_id
GROUP BY ALL
"""

SCORE_AGREEMENT = f"""
WITH {_CURRENT_SCORES}
SELECT a.reviewer AS reviewer_a, b.reviewer AS reviewer_b, count(*) AS films,
       avg(a.score - b.score) AS mean_difference,
       avg(abs(a.score - b.score)) AS mean_absolute_difference,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN corr(a.score, b.score) END AS correlation
FROM current_scores a JOIN current_scores b ON a.movie_id = b.movie_id AND a.reviewer < b.reviewer
GROUP BY a.reviewer, b.reviewer
"""

SORTED_GENRE_REVENUES = f"""
WITH {FILM_FACTS}
SELECT genre, list(revenue ORDER BY revenue) AS revenues
FROM (SELECT unnest(list_distinct(genre)) AS genre, revenue FROM film_facts)
GROUP BY genre
"""

DECAY_CURVES = f"""
WITH {_DAILY},
points AS (
    SELECT title, ln(revenue) AS y, day - min(day) OVER (PARTITION BY title) AS x
    FROM daily
    WHERE revenue > 0
)
SELECT title, count(*) AS days_used, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       CASE WHEN slope < -0.000001 THEN ln(2) / -slope END AS half_life_days
FROM points
GROUP BY title
HAVING days_used >= 7
"""

FILM_FEATURES = f"""
WITH {FILM_TOTALS}
SELECT ln(total) AS log_revenue, list_distinct(genre) AS genres, rated,
       strftime(release_date_id, '%b') AS release_month
FROM film_totals
WHERE total > 0
"""

LOG_REVENUES = f"""
WITH {FILM_TOTALS}
SELECT title, ln(total) AS actual_log_revenue, release_date_id < DATE '2021-01-01' AS is_training
FROM film_totals
WHERE total > 0 AND release_date_id IS NOT NULL
"""

HOLDOUT_FORTNIGHT_REVENUES = f"""
WITH {_DAILY}
SELECT title, (sum(revenue) FILTER (day < 14))::BIGINT AS early_revenue,
       (sum(revenue) FILTER (day BETWEEN 14 AND 27))::BIGINT AS later_revenue
FROM daily
GROUP BY title
HAVING early_revenue > 0 AND later_revenue > 0 AND min(date_id) >= DATE '2021-01-01'
"""

KNOWN_GENRES = """
SELECT title, genre[1] AS known_genre,
       (known_genre IS NOT NULL AND release_date_id < DATE '2021-01-01') IS TRUE AS is_training
FROM dim_movies
WHERE plot <> 'N/A'
"""

WEEK_SHARES = f"""
WITH {_DAILY},
weeks AS (
    SELECT title, day // 7 AS week, sum(revenue) AS revenue FROM daily WHERE day < 28 GROUP BY ALL
),
openings AS (
    SELECT title, list(revenue ORDER BY week) AS sums, sum(revenue) AS total
    FROM weeks
    GROUP BY title
    HAVING count(*) FILTER (revenue > 0) = 4
)
SELECT title, sums[1] / total AS share_1, sums[2] / total AS share_2, sums[3] / total AS share_3,
       sums[4] / total AS share_4
FROM openings
"""
