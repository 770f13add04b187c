-- Returns linked per year and since inception, production against candidate.
WITH returns AS (
    SELECT DISTINCT *, year(period_end) AS y, 1 + coalesce(total_return, 0) AS growth
    FROM nav_series WHERE environment IN ('production', 'candidate')
), years AS (
    SELECT environment, level, entity_id, y, count(DISTINCT period_end) AS months, product(growth) - 1 AS r
    FROM returns GROUP BY ALL
), linked AS (
    SELECT *, product(r + 1) OVER (PARTITION BY environment, level, entity_id ORDER BY y) - 1 AS total FROM years
)
SELECT level, entity_id, CAST(y AS INT) AS year,
       coalesce(b.months, 0) AS months_base, coalesce(t.months, 0) AS months_target,
       round_even(b.r, 6) AS year_base, round_even(t.r, 6) AS year_target, round_even(t.r - b.r, 6) AS year_diff,
       round_even(b.total, 6) AS inception_base, round_even(t.total, 6) AS inception_target,
       round_even(t.total - b.total, 6) AS inception_diff
FROM (SELECT * FROM linked WHERE environment = 'production') b
FULL JOIN (SELECT * FROM linked WHERE environment = 'candidate') t USING (level, entity_id, y)
