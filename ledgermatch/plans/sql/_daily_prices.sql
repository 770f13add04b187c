SELECT firm_provided_key, price_date, avg(close) AS close, count(*) AS quotes
FROM market_prices GROUP BY firm_provided_key, price_date
