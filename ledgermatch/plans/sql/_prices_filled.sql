WITH d AS (SELECT * FROM ({DAILY_PRICES}) x WHERE close IS NOT NULL),
obs AS (SELECT DISTINCT price_date FROM d),
firsts AS (SELECT firm_provided_key, min(price_date) AS first FROM d GROUP BY ALL),
g AS (SELECT f.firm_provided_key, o.price_date FROM firsts f JOIN obs o ON o.price_date >= f.first)
SELECT g.firm_provided_key, g.price_date,
       last_value(d.close IGNORE NULLS) OVER (PARTITION BY g.firm_provided_key ORDER BY g.price_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       d.close IS NOT NULL AS quoted
FROM g LEFT JOIN d ON d.firm_provided_key = g.firm_provided_key AND d.price_date = g.price_date
