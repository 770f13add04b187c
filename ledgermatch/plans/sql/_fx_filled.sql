SELECT g.base_name, g.rate_date, g.foreign_name,
       last_value(q.close IGNORE NULLS) OVER (
           PARTITION BY g.base_name, g.foreign_name ORDER BY g.rate_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate,
       q.close IS NOT NULL AS quoted
FROM (
    SELECT p.base_name, p.foreign_name, CAST(d AS DATE) AS rate_date
    FROM (SELECT DISTINCT base_name, foreign_name FROM fx_rates) p
    JOIN (SELECT base_name, min(rate_date) AS lo, max(rate_date) AS hi FROM fx_rates GROUP BY base_name) s
      ON p.base_name = s.base_name,
    LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS d)
) g
LEFT JOIN (SELECT DISTINCT base_name, foreign_name, rate_date, close FROM fx_rates) q
  ON q.base_name = g.base_name AND q.foreign_name = g.foreign_name AND q.rate_date = g.rate_date
