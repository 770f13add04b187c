-- Rows of each custodian feed in today's drop.
SELECT 'custodian_lots' AS feed, {TODAY} AS snapshot_date,
       (SELECT count(*) FROM custodian_lots WHERE snapshot_date = {TODAY}) AS row_count
UNION ALL
SELECT 'custodian_txns', {TODAY},
       (SELECT count(*) FROM custodian_txns WHERE snapshot_date = {TODAY})
