"""DuckDB reference queries that compute the audience jobs' expected results from their inputs."""

from tallymill.functions.expected_sql import split_fields_sql, parse_integer_sql

PEOPLE_SQL = f"""
SELECT * FROM (
    SELECT {parse_integer_sql("f[1]", "BIGINT")} AS id, f[2] AS name,
           {parse_integer_sql("f[3]")} AS age, {parse_integer_sql("f[4]")} AS num_friends
    FROM (SELECT {split_fields_sql("line", "','")} AS f FROM people_lines))
WHERE COLUMNS(*) IS NOT NULL
"""

VISITS_WITH_DAYS_SQL = r"""
SELECT *, if(regexp_full_match(visited_on, '\d{4}-\d\d-\d\d'), try_cast(visited_on AS DATE), NULL)
       AS visit_day
FROM site_visits
"""

DATED_VISITS_SQL = f"SELECT * FROM ({VISITS_WITH_DAYS_SQL}) WHERE visit_day IS NOT NULL"

AVERAGE_BY_DAY_SQL = f"""
SELECT visited_on, avg(time_spent) OVER (ORDER BY visited_on NULLS FIRST) AS running_avg
FROM site_visits JOIN ({PEOPLE_SQL}) ON id = user_id WHERE id IN (1, 2)
"""

AVERAGE_BY_VISIT_SQL = f"""
SELECT visited_on, user_id, time_spent,
       avg(time_spent) OVER (ORDER BY visited_on NULLS FIRST, user_id, time_spent NULLS FIRST
                             ROWS UNBOUNDED PRECEDING) AS running_avg
FROM site_visits JOIN ({PEOPLE_SQL}) ON id = user_id WHERE id <> 3
"""

AGE_ENGAGEMENT_SQL = f"""
WITH persons AS (
    SELECT * FROM ({PEOPLE_SQL})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY age DESC, num_friends DESC) = 1
)
SELECT * FROM (SELECT age, count(*) AS people, avg(num_friends) AS mean_friends
               FROM persons GROUP BY age)
JOIN (SELECT age, count(user_id) AS visits, avg(time_spent) AS mean_time_spent
      FROM persons LEFT JOIN site_visits ON id = user_id GROUP BY age) USING (age)
"""

USER_RUNNING_MEANS_SQL = f"""
SELECT DISTINCT user_id, visit_day, count(*) OVER (PARTITION BY user_id, visit_day) AS visits,
       avg(time_spent) OVER (PARTITION BY user_id ORDER BY visit_day) AS running_avg
FROM ({DATED_VISITS_SQL}) WHERE user_id IS NOT NULL
"""

WEEK_MEANS_SQL = f"""
SELECT DISTINCT user_id, visit_day, count(*) OVER own AS week_visits,
       avg(time_spent) OVER own AS user_avg, avg(time_spent) OVER site AS site_avg
FROM ({DATED_VISITS_SQL})
WINDOW own AS (PARTITION BY user_id ORDER BY visit_day RANGE INTERVAL 6 DAY PRECEDING),
       site AS (ORDER BY visit_day RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY user_id IS NOT NULL
"""

EXACT_ACTIVE_USERS_SQL = f"""
SELECT DISTINCT visit_day, count(*) OVER (PARTITION BY visit_day) AS visits,
       count(DISTINCT user_id) OVER (PARTITION BY visit_day) AS users_1d,
       count(DISTINCT user_id) OVER (ORDER BY visit_day RANGE INTERVAL 6 DAY PRECEDING) AS users_7d,
       count(DISTINCT user_id) OVER (ORDER BY visit_day RANGE INTERVAL 27 DAY PRECEDING)
       AS users_28d
FROM ({DATED_VISITS_SQL}) WHERE user_id IS NOT NULL
"""

WEEKLY_COHORTS_SQL = f"""
WITH weekly AS (
    SELECT user_id, time_spent, date_trunc('week', visit_day)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM ({DATED_VISITS_SQL}) WHERE user_id IS NOT NULL
)
SELECT cohort_week, ((through - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS cohort_users,
       count(DISTINCT user_id) FILTER (week = through) AS active_users,
       active_users / cohort_users AS retention,
       coalesce(sum(time_spent), 0) / cohort_users AS minutes_per_user
FROM weekly JOIN (SELECT DISTINCT week AS through FROM weekly) ON week <= through
GROUP BY cohort_week, through
"""
