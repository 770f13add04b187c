-- Unaggregated custodian lots since the start date for today's new break keys.
WITH k AS ({NEW_BREAK_KEYS})
SELECT l.snapshot_date AS source, l.position_date, l.account_code, l.security_id,
       l."current", l.price, l.mv_local, l.loaded_at
FROM custodian_lots l SEMI JOIN k
  ON k.account_id IS NOT DISTINCT FROM l.account_code
 AND k.lookup_id IS NOT DISTINCT FROM l.security_id
WHERE l.snapshot_date >= {SINCE}
