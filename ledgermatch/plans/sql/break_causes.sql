-- For each break, the changes of the input that alone would end it.
WITH breaks AS (
    SELECT DISTINCT snapshot_date, account_id, security_id FROM ({BREAKS_ALL}) b
), still AS (
    SELECT DISTINCT 1 AS n, 'dead' AS cause, snapshot_date, account_id, security_id FROM ({BREAKS_IF_LIVE}) b
    UNION ALL SELECT DISTINCT 2, 'sleeve', snapshot_date, account_id, security_id FROM ({BREAKS_IF_WHOLE}) b
    UNION ALL SELECT DISTINCT 3, 'date', snapshot_date, account_id, security_id FROM ({BREAKS_IF_DATED}) b
    UNION ALL SELECT DISTINCT 4, 'repeats', snapshot_date, account_id, security_id FROM ({BREAKS_IF_ONCE}) b
    UNION ALL SELECT DISTINCT 5, 'prices', snapshot_date, account_id, security_id FROM ({BREAKS_IF_PRICED}) b
), causes(n, cause) AS (VALUES (1, 'dead'), (2, 'sleeve'), (3, 'date'), (4, 'repeats'), (5, 'prices'))
SELECT b.snapshot_date, b.account_id, b.security_id,
       coalesce(list(c.cause ORDER BY c.n) FILTER (s.n IS NULL), []) AS causes
FROM breaks b CROSS JOIN causes c
LEFT JOIN still s ON s.n = c.n AND s.snapshot_date = b.snapshot_date
     AND s.account_id IS NOT DISTINCT FROM b.account_id AND s.security_id IS NOT DISTINCT FROM b.security_id
GROUP BY ALL
