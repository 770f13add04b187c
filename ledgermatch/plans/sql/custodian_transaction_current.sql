-- The current version of every custodian transaction.
SELECT * FROM ({CURRENT_TXNS}) c
