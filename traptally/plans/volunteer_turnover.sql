-- Exact volunteers who returned, left or joined between any two weeks.
WITH active AS (
    SELECT DISTINCT date_trunc('week', created_at)::DATE AS week, user_name FROM classifications WHERE workflow_id = 4471
), sizes AS (
    SELECT week, count(*) AS n FROM active GROUP BY week
), both_weeks AS (
    SELECT a.week AS earlier, b.week AS later, count(*) AS n FROM active a JOIN active b ON a.user_name = b.user_name AND a.week < b.week GROUP BY ALL
)
SELECT a.week AS earlier_week, b.week AS later_week, a.n AS n_earlier, b.n AS n_later, coalesce(r.n, 0) AS n_returned,
       a.n - coalesce(r.n, 0) AS n_lost, b.n - coalesce(r.n, 0) AS n_gained
FROM sizes a JOIN sizes b ON a.week < b.week LEFT JOIN both_weeks r ON r.earlier = a.week AND r.later = b.week
