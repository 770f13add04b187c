WITH r AS (
    SELECT r0.*, CASE WHEN t.security_type_code = 'ca' THEN 'Cashlike'
                      WHEN t.security_type_code IN ('pe', 'rp') THEN 'True PE'
                      WHEN t.security_type_code IN ('en', 'hf', 'hp', 'lp', 'oa', 'pl', 'pp', 'zp')
                           THEN 'Non-marketable'
                      ELSE 'Marketable' END AS cat
    FROM ({GRID_INPUT}) r0
    LEFT JOIN (SELECT DISTINCT security_id, security_type_code FROM securities) t
      ON r0.security_id = t.security_id
),
counts AS (
    SELECT account_id, cat AS category, count(*) AS positions,
           count(*) FILTER (WHERE NOT units_reconciled) AS units_breaks,
           count(*) FILTER (WHERE NOT price_reconciled) AS price_breaks,
           count(*) FILTER (WHERE NOT mv_reconciled) AS mv_breaks,
           count(*) FILTER (WHERE NOT (units_reconciled AND price_reconciled AND mv_reconciled)) AS any_breaks
    FROM r GROUP BY account_id, cat
)
SELECT a.account_id, c.category,
       coalesce(n.positions, 0) AS positions, coalesce(n.units_breaks, 0) AS units_breaks,
       coalesce(n.price_breaks, 0) AS price_breaks, coalesce(n.mv_breaks, 0) AS mv_breaks,
       coalesce(n.any_breaks, 0) AS any_breaks
FROM (SELECT DISTINCT account_id FROM counts) a
CROSS JOIN (SELECT DISTINCT category FROM counts) c
LEFT JOIN counts n ON n.account_id IS NOT DISTINCT FROM a.account_id AND n.category = c.category
