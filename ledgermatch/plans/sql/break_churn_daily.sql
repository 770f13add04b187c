-- Break keys opened, fixed and kept per snapshot date versus the one before.
WITH k AS ({OPEN_KEYS}),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
      FROM (SELECT DISTINCT snapshot_date FROM custodian_lots) x)
SELECT d.snapshot_date,
       (SELECT count(*) FROM k WHERE k.idx = d.idx) AS open_keys,
       (SELECT count(*) FROM k WHERE k.idx = d.idx AND NOT EXISTS (
            SELECT 1 FROM k p WHERE p.idx = d.idx - 1
              AND p.account_id IS NOT DISTINCT FROM k.account_id
              AND p.security_id IS NOT DISTINCT FROM k.security_id)) AS new_keys,
       (SELECT count(*) FROM k p WHERE p.idx = d.idx - 1 AND NOT EXISTS (
            SELECT 1 FROM k WHERE k.idx = d.idx
              AND p.account_id IS NOT DISTINCT FROM k.account_id
              AND p.security_id IS NOT DISTINCT FROM k.security_id)) AS fixed_keys,
       (SELECT count(*) FROM k WHERE k.idx = d.idx AND EXISTS (
            SELECT 1 FROM k p WHERE p.idx = d.idx - 1
              AND p.account_id IS NOT DISTINCT FROM k.account_id
              AND p.security_id IS NOT DISTINCT FROM k.security_id)) AS kept_keys
FROM d WHERE d.idx > 1
