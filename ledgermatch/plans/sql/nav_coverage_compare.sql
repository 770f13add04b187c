-- Months production and staging each have per level and entity.
WITH m AS (
    SELECT level, entity_id, period_end,
           bool_or(environment = 'production') AS b, bool_or(environment = 'staging') AS t
    FROM nav_series WHERE environment IN ('production', 'staging')
    GROUP BY level, entity_id, period_end
)
SELECT level, entity_id,
       count(*) FILTER (WHERE period_end IS NOT NULL AND b) AS base_months,
       count(*) FILTER (WHERE period_end IS NOT NULL AND t) AS target_months,
       count(*) FILTER (WHERE period_end IS NOT NULL AND b AND t) AS both_months,
       count(*) FILTER (WHERE period_end IS NOT NULL AND b AND NOT t) AS only_base,
       count(*) FILTER (WHERE period_end IS NOT NULL AND t AND NOT b) AS only_target
FROM m GROUP BY level, entity_id
