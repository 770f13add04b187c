-- Template: full position reconciliation of snapshot date {DATE}.
WITH params AS (SELECT {DATE} AS d),
book AS (
    SELECT DISTINCT position_date, account, instrument, scale, units, price, mv
    FROM (
        SELECT position_date, account, instrument, scale, units, price, is_dead,
               CASE WHEN instrument = 'USD' THEN units ELSE mv END AS mv
        FROM book_positions
        WHERE position_date = (SELECT d FROM params)
    ) b
    WHERE is_dead = 'f'
      AND NOT coalesce(contains(account, '_'), false)
      AND NOT (units IS NULL AND mv IS NULL)
),
lots AS (
    SELECT position_date, account_code, security_id,
           coalesce(price, 0.0) AS price,
           coalesce(sum(CAST("current" AS DECIMAL(38, 10))), 0)::DOUBLE AS units,
           coalesce(sum(CAST(mv_local AS DECIMAL(38, 10))), 0)::DOUBLE AS mv
    FROM custodian_lots
    WHERE snapshot_date = (SELECT d FROM params) AND position_date IS NOT NULL
    GROUP BY position_date, account_code, security_id, coalesce(price, 0.0)
),
cust AS (
    SELECT DISTINCT position_date, account_code,
           CASE WHEN security_id = '03B23496-1E71-4F15-261F-20095D3E77FC'
                THEN 'USD' ELSE security_id END AS security_id,
           price, units, mv
    FROM lots
),
matched AS (
    SELECT coalesce(b.position_date, c.position_date) AS position_date,
           coalesce(b.account, c.account_code) AS account_id,
           coalesce(b.instrument, c.security_id) AS security_id,
           coalesce(b.units, 0) AS units_book, coalesce(c.units, 0) AS units_custodian,
           coalesce(b.mv, 0) AS mv_book, coalesce(c.mv, 0) AS mv_custodian,
           coalesce(b.price, 0) AS price_book, coalesce(c.price, 0) AS price_custodian
    FROM book b FULL OUTER JOIN cust c
      ON b.position_date IS NOT DISTINCT FROM c.position_date
     AND b.account IS NOT DISTINCT FROM c.account_code
     AND b.instrument IS NOT DISTINCT FROM c.security_id
),
master AS (
    SELECT DISTINCT security_id, security_name, symbol, security_type_code
    FROM securities
    WHERE NOT (security_id IS NULL AND security_name IS NULL AND symbol IS NULL
               AND security_type_code IS NULL)
),
enriched AS (
    SELECT m0.*,
           CASE WHEN m0.security_id = 'USD' THEN 'US Dollar' ELSE s.security_name END AS security_name,
           CASE WHEN m0.security_id = 'USD' THEN 'cash' ELSE s.symbol END AS symbol,
           CASE WHEN m0.security_id = 'USD' THEN 'ca' ELSE s.security_type_code END AS security_type
    FROM matched m0 LEFT JOIN master s ON m0.security_id = s.security_id
),
classified AS (
    SELECT *,
           CASE WHEN security_type = 'ca' THEN 'Cashlike'
                WHEN security_type IN ('pe', 'rp') THEN 'True PE'
                WHEN security_type IN ('en', 'hf', 'hp', 'lp', 'oa', 'pl', 'pp', 'zp')
                     THEN 'Non Marketable'
                ELSE 'Marketable' END AS category,
           round_even(abs(units_book - units_custodian) * 100, 0) / 100 AS ud,
           round_even(abs(mv_book - mv_custodian) * 100, 0) / 100 AS md,
           round_even(abs(price_book - price_custodian) * 100, 0) / 100 AS pd
    FROM enriched
),
compared AS (
    SELECT position_date, account_id, security_id, security_name, symbol,
           security_type, category,
           CASE WHEN private THEN NULL ELSE units_book END AS units_book,
           CASE WHEN private THEN NULL ELSE units_custodian END AS units_custodian,
           CASE WHEN private THEN NULL ELSE ud END AS units_diff,
           CASE WHEN private THEN true ELSE ud < 0.10 END AS units_reconciled,
           mv_book, mv_custodian, md AS mv_diff, md < 10 AS mv_reconciled,
           CASE WHEN private THEN NULL ELSE price_book END AS price_book,
           CASE WHEN private THEN NULL ELSE price_custodian END AS price_custodian,
           CASE WHEN private THEN NULL ELSE pd END AS price_diff,
           CASE WHEN private THEN true ELSE pd < 0.01 END AS price_reconciled
    FROM (SELECT *, category IN ('Non Marketable', 'True PE') AS private FROM classified) x
)
SELECT * FROM compared
WHERE coalesce(units_book, 0) <> 0 OR coalesce(units_custodian, 0) <> 0
   OR coalesce(mv_book, 0) <> 0 OR coalesce(mv_custodian, 0) <> 0
