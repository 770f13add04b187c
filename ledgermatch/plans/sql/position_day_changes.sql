-- Day-over-day change of custodian unit totals per account and security.
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
           FROM (SELECT DISTINCT snapshot_date FROM custodian_lots) x),
t AS (
    SELECT l.snapshot_date, l.account_code, l.security_id, d.idx,
           coalesce(sum(CAST(l."current" AS DECIMAL(38, 10))), 0)::DOUBLE AS units
    FROM custodian_lots l JOIN d ON l.snapshot_date = d.snapshot_date
    GROUP BY l.snapshot_date, l.account_code, l.security_id, d.idx
),
pairs AS (
    SELECT d.snapshot_date, coalesce(cur.account_code, prev.account_code) AS account_code,
           coalesce(cur.security_id, prev.security_id) AS security_id,
           coalesce(prev.units, 0.0) AS prev_units, coalesce(cur.units, 0.0) AS units
    FROM d
    JOIN (SELECT DISTINCT account_code, security_id, idx FROM t
          UNION SELECT DISTINCT account_code, security_id, idx + 1 FROM t) ks
      ON ks.idx = d.idx
    LEFT JOIN t cur ON cur.idx = d.idx AND cur.account_code IS NOT DISTINCT FROM ks.account_code
                   AND cur.security_id IS NOT DISTINCT FROM ks.security_id
    LEFT JOIN t prev ON prev.idx = d.idx - 1 AND prev.account_code IS NOT DISTINCT FROM ks.account_code
                    AND prev.security_id IS NOT DISTINCT FROM ks.security_id
    WHERE d.idx > 1
)
SELECT snapshot_date, account_code, security_id, prev_units, units, units - prev_units AS change
FROM pairs WHERE abs(units - prev_units) >= 0.0005
