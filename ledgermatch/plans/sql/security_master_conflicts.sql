-- Securities whose master holds two or more differing rows.
SELECT security_id, count(*) AS variants, sum(n)::BIGINT AS copies,
       bool_or(security_name IS NULL AND symbol IS NULL AND security_type_code IS NULL
               AND currency IS NULL AND uom IS NULL) AS all_null_variant
FROM (SELECT security_id, security_name, symbol, security_type_code, currency, uom,
             count(*) AS n FROM securities GROUP BY ALL) v
GROUP BY security_id HAVING count(*) >= 2
