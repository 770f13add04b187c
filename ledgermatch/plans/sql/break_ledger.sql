-- Every run of consecutive snapshot dates on which a key breaks, open or fixed.
WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
    FROM (SELECT DISTINCT snapshot_date FROM custodian_lots) x
),
k AS (
    SELECT b.account_id, b.security_id, b.snapshot_date, d.idx, max(b.mv_diff) AS mv
    FROM ({BREAKS_ALL}) b JOIN days d ON b.snapshot_date = d.snapshot_date
    GROUP BY ALL
),
r AS (
    SELECT *, idx - row_number() OVER (PARTITION BY account_id, security_id ORDER BY idx) AS run FROM k
),
runs AS (
    SELECT account_id, security_id, min(snapshot_date) AS first_open_date, max(snapshot_date) AS last_open_date,
           max(idx) AS last_idx, count(*) AS open_days,
           first(mv ORDER BY idx) AS first_mv, last(mv ORDER BY idx) AS last_mv, max(mv) AS peak_mv
    FROM r GROUP BY account_id, security_id, run
)
SELECT account_id, security_id, first_open_date, last_open_date, days.snapshot_date AS fixed_date,
       CAST(open_days AS INTEGER) AS open_days,
       row_number() OVER (PARTITION BY account_id, security_id ORDER BY first_open_date) - 1 AS earlier_runs,
       first_mv AS first_mv_diff, last_mv AS last_mv_diff, peak_mv AS peak_mv_diff
FROM runs LEFT JOIN days ON days.idx = last_idx + 1
