-- Mapped and orphan transaction counts per custodian account.
WITH m AS (
    SELECT *, CASE WHEN origin_id IS NULL THEN NULL
                   ELSE left(origin_id, greatest(length(origin_id) - 2, 0)) END AS g
    FROM mapped_txns
    WHERE NOT coalesce(ends_with(custodian_account_id, 'benchmark'), false)
)
SELECT custodian_account_id, count(*) AS mapped_rows,
       count(*) FILTER (WHERE g IS NULL OR g NOT IN (
           SELECT transaction_guid FROM custodian_txns WHERE transaction_guid IS NOT NULL)) AS orphan_rows,
       (count(*) FILTER (WHERE g IS NULL OR g NOT IN (
           SELECT transaction_guid FROM custodian_txns WHERE transaction_guid IS NOT NULL)))::DOUBLE
           / count(*) AS orphan_share
FROM m GROUP BY custodian_account_id
