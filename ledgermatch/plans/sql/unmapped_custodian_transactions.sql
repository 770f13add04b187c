-- Current custodian transactions that no mapped transaction names.
SELECT transaction_guid, account_code, transaction_code, trade_date, amount, last_seen
FROM ({CURRENT_TXNS}) c
WHERE c.transaction_guid IS NULL OR c.transaction_guid NOT IN (
    SELECT left(origin_id, greatest(length(origin_id) - 2, 0)) FROM mapped_txns
    WHERE origin_id IS NOT NULL)
