-- Cash transfers and custodian entries that don't pair off.
WITH legs AS (
    SELECT DISTINCT account, trade_date AS transfer_date,
           CASE WHEN transaction_type IN ('withdrawal', 'transfer-cash-out', 'internal-transfer-cash-out')
                THEN 'out' ELSE 'in' END AS direction,
           transaction_currency AS currency, abs(transaction_amount) AS amount,
           transaction_id AS book_id, NULL AS custodian_id
    FROM book_transfers
    WHERE is_cancelled = 'f' AND transaction_type IN (
        'deposit', 'transfer-cash-in', 'internal-transfer-cash-in',
        'withdrawal', 'transfer-cash-out', 'internal-transfer-cash-out')
    UNION ALL
    SELECT DISTINCT account_code, value_date, CASE entry_code WHEN 'dp' THEN 'in' ELSE 'out' END,
           currency, abs(amount), NULL, entry_id
    FROM custodian_cash WHERE entry_code IN ('dp', 'wd')
)
SELECT account, transfer_date, direction, currency, amount,
       count(book_id) AS book_count, count(custodian_id) AS custodian_count,
       CASE WHEN count(book_id) < count(custodian_id) THEN 'book' ELSE 'custodian' END AS missing_side,
       abs(count(book_id) - count(custodian_id)) AS missing,
       coalesce(list(book_id ORDER BY book_id) FILTER (book_id IS NOT NULL), []) AS book_ids,
       coalesce(list(custodian_id ORDER BY custodian_id) FILTER (custodian_id IS NOT NULL), []) AS custodian_ids
FROM legs GROUP BY ALL HAVING count(book_id) <> count(custodian_id)
