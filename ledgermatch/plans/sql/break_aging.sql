-- Consecutive snapshot dates each open break has been breaking, and since when.
WITH k AS ({OPEN_KEYS}),
runs AS (
    SELECT *, idx - row_number() OVER (PARTITION BY account_id, security_id ORDER BY idx) AS run
    FROM k
)
SELECT snapshot_date, account_id, security_id,
       CAST(row_number() OVER (PARTITION BY account_id, security_id, run ORDER BY idx) AS INTEGER) AS open_days,
       min(snapshot_date) OVER (PARTITION BY account_id, security_id, run) AS first_open_date
FROM runs
