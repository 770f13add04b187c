-- Distinct security master rows with their reconciliation asset category.
SELECT security_id, security_name, symbol, security_type_code,
       CASE WHEN security_type_code = 'ca' THEN 'Cashlike'
            WHEN security_type_code IN ('pe', 'rp') THEN 'True PE'
            WHEN security_type_code IN ('en', 'hf', 'hp', 'lp', 'oa', 'pl', 'pp', 'zp')
                 THEN 'Non Marketable'
            ELSE 'Marketable' END AS category
FROM (SELECT DISTINCT security_id, security_name, symbol, security_type_code FROM securities) s
