-- Latest known price on or before each security transfer's trade date.
SELECT t.transaction_id, t.security, t.trade_date,
       (SELECT arg_max(close, price_date) FROM ({DAILY_PRICES}) d
        WHERE d.firm_provided_key = t.security AND d.price_date <= t.trade_date
          AND d.close IS NOT NULL) AS price,
       (SELECT max(price_date) FROM ({DAILY_PRICES}) d
        WHERE d.firm_provided_key = t.security AND d.price_date <= t.trade_date
          AND d.close IS NOT NULL) AS price_date
FROM book_transfers t WHERE t.security IS NOT NULL AND t.trade_date IS NOT NULL
