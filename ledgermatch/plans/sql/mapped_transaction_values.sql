-- Current custodian transactions against the book's legs of them.
WITH legs AS (
    SELECT left(origin_id, greatest(length(origin_id) - 2, 0)) AS guid, *
    FROM (SELECT DISTINCT * FROM mapped_txns)
), compared AS (
    SELECT c.transaction_guid, c.account_code, c.trade_date, count(*) AS legs, c.amount AS custodian_amount,
           sum(l.amount::DECIMAL(38, 10))::DOUBLE AS book_amount,
           bool_and(coalesce(l.custodian_account_id = c.account_code, false)) AS account_agrees,
           bool_and(coalesce(l.trade_date = c.trade_date, false)) AS date_agrees
    FROM ({CURRENT_TXNS}) c JOIN legs l ON l.guid = c.transaction_guid
    GROUP BY c.transaction_guid, c.account_code, c.trade_date, c.amount
)
SELECT transaction_guid, account_code, trade_date, legs, custodian_amount, book_amount,
       round_even(book_amount - custodian_amount, 2) AS amount_diff, account_agrees, date_agrees,
       round_even(book_amount - custodian_amount, 2) = 0 AND account_agrees AND date_agrees AS reconciled
FROM compared
