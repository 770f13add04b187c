-- Custodian transactions sent in several folders, and whether the amount changed.
WITH f AS (
    SELECT transaction_guid, count(DISTINCT snapshot_date) AS folders,
           min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM custodian_txns GROUP BY transaction_guid HAVING count(DISTINCT snapshot_date) >= 2
)
SELECT f.transaction_guid, f.folders, f.first_seen, f.last_seen,
       (SELECT any_value(amount) FROM custodian_txns t WHERE t.transaction_guid = f.transaction_guid
          AND t.snapshot_date = f.first_seen) AS first_amount,
       (SELECT any_value(amount) FROM custodian_txns t WHERE t.transaction_guid = f.transaction_guid
          AND t.snapshot_date = f.last_seen) AS last_amount,
       (SELECT any_value(amount) FROM custodian_txns t WHERE t.transaction_guid = f.transaction_guid
          AND t.snapshot_date = f.first_seen)
       IS DISTINCT FROM
       (SELECT any_value(amount) FROM custodian_txns t WHERE t.transaction_guid = f.transaction_guid
          AND t.snapshot_date = f.last_seen) AS amount_changed
FROM f
