-- NAV series with month ends missing between their first and last month.
WITH s AS (
    SELECT environment, level, entity_id, min(period_end) AS first_month,
           max(period_end) AS last_month, count(DISTINCT period_end) AS months_present
    FROM nav_series WHERE period_end IS NOT NULL GROUP BY ALL
),
cal AS (
    SELECT s.environment, s.level, s.entity_id, CAST(last_day(m) AS DATE) AS me
    FROM s, LATERAL (SELECT unnest(generate_series(date_trunc('month', s.first_month),
                                                   s.last_month, INTERVAL 1 MONTH)) AS m)
),
missing AS (
    SELECT c.environment, c.level, c.entity_id, count(*) AS months_missing
    FROM cal c
    WHERE c.me >= (SELECT first_month FROM s WHERE s.environment = c.environment
                   AND s.level = c.level AND s.entity_id = c.entity_id)
      AND c.me <= (SELECT last_month FROM s WHERE s.environment = c.environment
                   AND s.level = c.level AND s.entity_id = c.entity_id)
      AND NOT EXISTS (SELECT 1 FROM nav_series n WHERE n.environment = c.environment
                      AND n.level = c.level AND n.entity_id = c.entity_id AND n.period_end = c.me)
    GROUP BY ALL
)
SELECT s.environment, s.level, s.entity_id, s.first_month, s.last_month, s.months_present,
       m.months_missing
FROM s JOIN missing m USING (environment, level, entity_id)
WHERE m.months_missing > 0
