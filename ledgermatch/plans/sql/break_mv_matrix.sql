-- Zero-filled daily custodian mv totals since the start date for today's mv breaks.
WITH keys AS (
    SELECT DISTINCT account_id, security_id,
           CASE WHEN security_id = 'USD' THEN '03B23496-1E71-4F15-261F-20095D3E77FC'
                ELSE security_id END AS lookup_id
    FROM ({BREAKS_TODAY}) b WHERE NOT mv_reconciled
),
dates AS (SELECT DISTINCT snapshot_date FROM custodian_lots WHERE snapshot_date >= {SINCE}),
totals AS (
    SELECT k.account_id, k.security_id, l.snapshot_date,
           coalesce(sum(CAST(l.mv_local AS DECIMAL(38, 10))), 0)::DOUBLE AS v
    FROM keys k JOIN custodian_lots l
      ON k.account_id IS NOT DISTINCT FROM l.account_code
     AND k.lookup_id IS NOT DISTINCT FROM l.security_id
    WHERE l.snapshot_date >= {SINCE}
    GROUP BY k.account_id, k.security_id, l.snapshot_date
),
live AS (SELECT DISTINCT account_id, security_id FROM totals WHERE v <> 0)
SELECT k.account_id, k.security_id, d.snapshot_date, coalesce(t.v, 0.0) AS mv
FROM live k CROSS JOIN dates d
LEFT JOIN totals t ON t.account_id IS NOT DISTINCT FROM k.account_id
                  AND t.security_id IS NOT DISTINCT FROM k.security_id
                  AND t.snapshot_date = d.snapshot_date
