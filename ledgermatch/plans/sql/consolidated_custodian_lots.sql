-- Custodian lots per date, account, security and price, with cash renamed.
SELECT snapshot_date, position_date, account_code,
       CASE WHEN security_id = '03B23496-1E71-4F15-261F-20095D3E77FC' THEN 'USD'
            ELSE security_id END AS security_id,
       coalesce(price, 0.0) AS price,
       coalesce(sum(CAST("current" AS DECIMAL(38, 10))), 0)::DOUBLE AS units,
       coalesce(sum(CAST(mv_local AS DECIMAL(38, 10))), 0)::DOUBLE AS mv
FROM custodian_lots WHERE position_date IS NOT NULL
GROUP BY snapshot_date, position_date, account_code, security_id, coalesce(price, 0.0)
