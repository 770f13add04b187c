-- Price-valued security transfers that found no price, with the reason.
SELECT v.transaction_id, v.account, v.trade_date, v.security, v.transaction_type,
       CASE WHEN v.security IS NULL THEN 'no_security'
            WHEN f.first IS NULL THEN 'never_priced'
            WHEN v.trade_date < f.first THEN 'before_first_price'
            ELSE 'unobserved_date' END AS reason
FROM ({TRANSFER_VALUES_USD}) v
LEFT JOIN (SELECT firm_provided_key, min(price_date) AS first FROM market_prices
           WHERE close IS NOT NULL GROUP BY ALL) f ON f.firm_provided_key = v.security
WHERE contains(v.transaction_type, 'security')
  AND v.market_value_in_transaction_currency IS NULL AND v.market_price IS NULL
