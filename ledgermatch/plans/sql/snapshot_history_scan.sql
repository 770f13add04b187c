-- Custodian transactions of every folder on or after the start date.
SELECT snapshot_date AS source, transaction_guid, account_code, security_id1,
       transaction_code, trade_date, settle_date, quantity, amount, currency, description
FROM custodian_txns WHERE snapshot_date >= {SINCE}
