-- Breaks of the latest snapshot date: units or market value out of tolerance.
SELECT *, false AS reconciled FROM ({RECON_TODAY}) r
WHERE NOT (units_reconciled AND mv_reconciled)
