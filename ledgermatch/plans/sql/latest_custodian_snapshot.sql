-- Custodian rows of the latest delivered snapshot date.
SELECT * FROM custodian_lots WHERE snapshot_date = {TODAY}
