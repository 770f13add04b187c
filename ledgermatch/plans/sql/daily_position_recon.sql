-- Full position reconciliation of the latest custodian snapshot date.
SELECT * FROM ({RECON_TODAY}) r
