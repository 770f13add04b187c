-- Every custodian lot once, flagged on time within 72 hours of its snapshot date.
SELECT *, loaded_at <= CAST(snapshot_date AS TIMESTAMP) + INTERVAL 72 HOUR AS on_time
FROM custodian_lots
