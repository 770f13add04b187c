-- Custodian transactions since the start date behind today's new breaks.
WITH k AS ({NEW_BREAK_KEYS})
SELECT t.snapshot_date AS source, t.transaction_guid, t.account_code, t.security_id1,
       t.transaction_code, t.trade_date, t.settle_date, t.quantity, t.amount,
       t.currency, t.description
FROM custodian_txns t SEMI JOIN k
  ON k.account_id IS NOT DISTINCT FROM t.account_code
 AND k.lookup_id IS NOT DISTINCT FROM t.security_id1
WHERE t.snapshot_date >= {SINCE}
