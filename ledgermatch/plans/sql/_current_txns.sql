SELECT t.transaction_guid, f.first_seen, f.last_seen, t.account_code, t.security_id1,
       t.transaction_code, t.trade_date, t.settle_date, t.quantity, t.amount,
       t.currency, t.description
FROM (SELECT transaction_guid, min(snapshot_date) AS first_seen,
             max(snapshot_date) AS last_seen
      FROM custodian_txns GROUP BY transaction_guid) f
JOIN (SELECT DISTINCT * FROM custodian_txns) t
  ON t.transaction_guid IS NOT DISTINCT FROM f.transaction_guid
 AND t.snapshot_date = f.last_seen
