-- MV breaks per category at several unrounded tolerances, for today.
SELECT r.category, t.threshold, count(*) AS positions,
       count(*) FILTER (WHERE abs(coalesce(r.mv_book, 0) - coalesce(r.mv_custodian, 0)) >= t.threshold) AS mv_breaks
FROM ({RECON_TODAY}) r
CROSS JOIN (SELECT unnest([1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 1000.0]) AS threshold) t
GROUP BY r.category, t.threshold
