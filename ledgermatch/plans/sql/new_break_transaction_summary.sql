-- Custodian activity since the start date behind each of today's new break keys.
WITH k AS ({NEW_BREAK_KEYS}),
cur AS ({CURRENT_TXNS})
SELECT k.account_id, k.security_id,
       count(c.transaction_guid) AS transactions,
       coalesce(sum(CASE WHEN c.transaction_code IN ('by', 'ti') THEN c.quantity
                         WHEN c.transaction_code IN ('sl', 'to') THEN -c.quantity
                         ELSE 0.0 END), 0.0) AS net_quantity,
       max(c.trade_date) AS last_trade_date
FROM k LEFT JOIN cur c
  ON c.last_seen >= {SINCE}
 AND c.account_code IS NOT DISTINCT FROM k.account_id
 AND c.security_id1 IS NOT DISTINCT FROM k.lookup_id
GROUP BY k.account_id, k.security_id
