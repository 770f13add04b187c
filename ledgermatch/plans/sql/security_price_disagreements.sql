-- Securities that book, custodian and market price apart on a snapshot date.
WITH named AS (
    SELECT snapshot_date AS price_date, security_id, account_code AS account, price AS custodian, NULL AS book
    FROM custodian_lots
    UNION ALL
    SELECT position_date, instrument, account, NULL, price FROM ({LIVE_BOOK}) b
    WHERE position_date IN (SELECT snapshot_date FROM custodian_lots)
), held AS (
    SELECT price_date, CASE security_id WHEN '03B23496-1E71-4F15-261F-20095D3E77FC' THEN 'USD' ELSE security_id END
           AS security_id, min(custodian) AS custodian_low, max(custodian) AS custodian_high,
           min(book) AS book_low, max(book) AS book_high, count(DISTINCT account) AS accounts
    FROM named GROUP BY 1, 2
), spreads AS (
    SELECT h.*, m.close AS market_close,
           round_even(greatest(custodian_high, book_high, m.close) - least(custodian_low, book_low, m.close), 2) AS spread
    FROM held h LEFT JOIN ({DAILY_PRICES}) m ON m.firm_provided_key = h.security_id AND m.price_date = h.price_date
)
SELECT price_date, security_id, custodian_low, custodian_high, book_low, book_high, market_close, spread, accounts
FROM spreads WHERE spread >= 0.01
