-- Carried-forward FX days per currency pair and the longest weekday run of them.
WITH f AS (SELECT *, rate IS NOT NULL AND NOT quoted AS carried,
                  dayofweek(rate_date) BETWEEN 1 AND 5 AS weekday FROM ({FX_FILLED}) x),
w AS (SELECT *, row_number() OVER (PARTITION BY base_name, foreign_name ORDER BY rate_date)
              - row_number() OVER (PARTITION BY base_name, foreign_name, carried ORDER BY rate_date) AS g
      FROM f WHERE weekday),
runs AS (SELECT base_name, foreign_name, max(n) AS longest FROM (
             SELECT base_name, foreign_name, g, count(*) AS n FROM w WHERE carried GROUP BY ALL) r
         GROUP BY ALL)
SELECT f.base_name, f.foreign_name,
       count(*) FILTER (WHERE carried) AS filled_days,
       count(*) FILTER (WHERE carried AND weekday) AS weekday_gaps,
       CAST(coalesce(any_value(runs.longest), 0) AS INTEGER) AS longest_weekday_run,
       count(*) FILTER (WHERE rate IS NULL) AS missing_days
FROM f LEFT JOIN runs USING (base_name, foreign_name)
GROUP BY f.base_name, f.foreign_name
