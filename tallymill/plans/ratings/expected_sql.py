"""DuckDB SQL that computes the expected results of the rating jobs from the input tables."""

from tallymill.functions.expected_sql import split_fields_sql, parse_integer_sql

_FIELDS_SQL = f"SELECT {split_fields_sql('line', 'chr(9)')} AS f FROM rating_lines"

STAR_COUNTS_SQL = f"""
SELECT f[3] AS rating, count(*) AS count FROM ({_FIELDS_SQL}) WHERE len(f) >= 3
GROUP BY ALL ORDER BY count, rating
"""

RATINGS_SQL = f"""
SELECT * FROM (
    SELECT {parse_integer_sql("f[1]", "BIGINT")} AS user_id,
           {parse_integer_sql("f[2]", "BIGINT")} AS movie_id,
           list_position(['1', '2', '3', '4', '5'], f[3]) AS stars,
           {parse_integer_sql("f[4]", "BIGINT")} AS rated_at
    FROM ({_FIELDS_SQL}))
WHERE COLUMNS(*) IS NOT NULL
"""

CURRENT_RATINGS_SQL = f"""
SELECT * FROM ({RATINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, stars DESC) = 1
"""

RATING_SUMMARY_SQL = f"""
SELECT movie_id, count(*) AS ratings, avg(stars) AS mean_stars,
       count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
       count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
       count(*) FILTER (stars = 5) AS stars_5
FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id
"""

SIMILAR_MOVIES_SQL = f"""
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
    FROM ({CURRENT_RATINGS_SQL}) WHERE stars >= 4
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_fans,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM fans a JOIN fans b USING (user_id) WHERE a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 5
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INT
       AS position, other_movie_id, common_fans, similarity
FROM pairs QUALIFY position <= 10
"""

BIAS_ADJUSTED_SCORES_SQL = f"""
WITH RECURSIVE rated AS (SELECT *, avg(stars) OVER () AS m FROM ({CURRENT_RATINGS_SQL})),
movies(step, movie_id, ratings, bias) AS (
    SELECT 1, movie_id, count(*), sum(stars - m) / (count(*) + 10) FROM rated GROUP BY movie_id
    UNION ALL
    SELECT step + 1, movie_id, count(*), sum(stars - m - user_bias) / (count(*) + 10)
    FROM rated
    JOIN (SELECT step, user_id, sum(stars - m - bias) / (count(*) + 10) AS user_bias
          FROM rated JOIN movies USING (movie_id) WHERE step < 10 GROUP BY ALL) USING (user_id)
    GROUP BY step, movie_id
)
SELECT movie_id, ratings, (SELECT max(m) FROM rated) + bias AS score FROM movies WHERE step = 10
"""
