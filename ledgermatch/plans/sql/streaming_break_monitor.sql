-- Positions and breaks of the reconciliation per custodian snapshot date.
SELECT d.snapshot_date, count(r.snapshot_date) AS positions,
       count(r.snapshot_date) FILTER (WHERE NOT (r.units_reconciled AND r.mv_reconciled)) AS breaks
FROM (SELECT DISTINCT snapshot_date FROM custodian_lots) d
LEFT JOIN ({RECON_ALL}) r ON r.snapshot_date = d.snapshot_date
GROUP BY d.snapshot_date
