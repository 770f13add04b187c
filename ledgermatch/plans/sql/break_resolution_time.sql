-- Every fixed break run: first and last open snapshot, the snapshot that fixed it, its length.
WITH k AS ({OPEN_KEYS}),
runs AS (
    SELECT *, idx - row_number() OVER (PARTITION BY account_id, security_id ORDER BY idx) AS run
    FROM k
),
r AS (
    SELECT account_id, security_id, min(snapshot_date) AS first_open_date,
           max(snapshot_date) AS last_open_date, min(idx) AS first_idx,
           max(idx) AS last_idx, count(*) AS open_days
    FROM runs GROUP BY account_id, security_id, run
),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
      FROM (SELECT DISTINCT snapshot_date FROM custodian_lots
            WHERE snapshot_date IS NOT NULL) x)
SELECT r.account_id, r.security_id, r.first_open_date, r.last_open_date,
       d.snapshot_date AS fixed_date, CAST(r.open_days AS INTEGER) AS open_days,
       r.first_idx = 1 AS open_since_first_snapshot
FROM r JOIN d ON d.idx = r.last_idx + 1
