SELECT DISTINCT b.snapshot_date, b.account_id, b.security_id, d.idx
FROM ({BREAKS_ALL}) b
JOIN (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
      FROM (SELECT DISTINCT snapshot_date FROM custodian_lots) x) d
  ON b.snapshot_date = d.snapshot_date
