-- Rows and month range per entity of the production account series.
SELECT entity_id, count(*) AS row_count, min(period_end) AS first_month,
       max(period_end) AS last_month
FROM (SELECT DISTINCT * FROM nav_series
      WHERE environment = 'production' AND level = 'account') x
GROUP BY entity_id
