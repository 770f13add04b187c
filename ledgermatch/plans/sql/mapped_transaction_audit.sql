-- Mapped transactions whose origin GUID is in no custodian folder, benchmark accounts exempt.
SELECT origin_id, transaction_guid, custodian_account_id, transaction_type, trade_date,
       amount, mapped_at
FROM (SELECT *, CASE WHEN origin_id IS NULL THEN NULL
                     ELSE left(origin_id, greatest(length(origin_id) - 2, 0)) END AS transaction_guid
      FROM mapped_txns) m
WHERE NOT coalesce(ends_with(custodian_account_id, 'benchmark'), false)
  AND (transaction_guid IS NULL
       OR transaction_guid NOT IN (SELECT transaction_guid FROM custodian_txns
                                   WHERE transaction_guid IS NOT NULL))
