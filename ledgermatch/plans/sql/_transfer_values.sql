WITH t AS (
    SELECT transaction_id, account, trade_date, security, transaction_type,
           transaction_currency, transaction_amount, transaction_quantity, trade_fx_rate,
           market_value_in_transaction_currency,
           contains(transaction_type, 'security') AS is_sec
    FROM book_transfers
    WHERE is_cancelled = 'f' AND transaction_type IN (
        'deposit', 'withdrawal', 'transfer-cash-in', 'transfer-cash-out',
        'transfer-security-in', 'transfer-security-out', 'internal-transfer-cash-in',
        'internal-transfer-cash-out', 'internal-transfer-security-in',
        'internal-transfer-security-out')
),
t2 AS (
    SELECT * FROM t
    WHERE NOT (is_sec AND market_value_in_transaction_currency IS NULL
               AND (coalesce(transaction_quantity = 0, false)
                    OR coalesce(contains(security, '-legacy'), false)))
),
attrs AS (SELECT security_id, min(security_name) AS security_name,
                 min(currency) AS security_currency, min(uom) AS uom
          FROM securities GROUP BY security_id),
fx AS (SELECT rate_date, foreign_name, rate FROM ({FX_FILLED}) f WHERE base_name = '{BASE}'),
cr AS (SELECT d.rate_date, c.rate AS cross_rate
       FROM (SELECT DISTINCT rate_date FROM fx) d
       LEFT JOIN (SELECT rate_date, rate FROM fx WHERE foreign_name = '{OTHER}') c
         ON c.rate_date = d.rate_date),
j AS (
    SELECT t2.*, a.security_name, a.security_currency, a.uom AS _uom, p.price AS market_price,
           coalesce(fx.rate, 1.0) AS fxr, cr.cross_rate AS xr,
           NOT is_sec AND trade_fx_rate IS NOT NULL AS own,
           NOT is_sec AND trade_fx_rate IS NULL AS table_cash,
           is_sec AND market_value_in_transaction_currency IS NOT NULL AS sec_mv
    FROM t2
    LEFT JOIN attrs a ON a.security_id = t2.security
    LEFT JOIN ({PRICES_FILLED}) p ON p.firm_provided_key = t2.security AND p.price_date = t2.trade_date
    LEFT JOIN fx ON fx.rate_date = t2.trade_date AND fx.foreign_name = t2.transaction_currency
    LEFT JOIN cr ON cr.rate_date = t2.trade_date
),
v AS (
    SELECT *,
           CASE WHEN sec_mv THEN market_value_in_transaction_currency ELSE transaction_amount END
               / nullif(fxr, 0) AS in_base,
           transaction_quantity * _uom * market_price AS pv
    FROM j
),
vals AS (
    SELECT *,
      CASE WHEN own OR table_cash THEN transaction_amount
           WHEN sec_mv THEN market_value_in_transaction_currency
           WHEN transaction_currency = 'USD' THEN {PX_USD}
           WHEN transaction_currency = 'CAD' THEN {PX_CAD} END AS vt,
      CASE WHEN own THEN (CASE WHEN transaction_currency = 'CAD' THEN transaction_amount
                               WHEN transaction_currency = 'USD' THEN transaction_amount * trade_fx_rate END)
           WHEN table_cash OR sec_mv THEN {TAB_CAD}
           ELSE {PX_CAD} END AS vc,
      CASE WHEN own THEN (CASE WHEN transaction_currency = 'CAD' THEN transaction_amount / nullif(trade_fx_rate, 0)
                               WHEN transaction_currency = 'USD' THEN transaction_amount END)
           WHEN table_cash OR sec_mv THEN {TAB_USD}
           ELSE {PX_USD} END AS vu
    FROM v
)
SELECT transaction_id, account, trade_date, security, transaction_type, transaction_currency,
       transaction_amount, transaction_quantity,
       CASE WHEN table_cash THEN fxr ELSE trade_fx_rate END AS trade_fx_rate,
       market_value_in_transaction_currency, security_name, security_currency, market_price,
       CASE WHEN own THEN NULL ELSE xr END AS cross_rate,
       CASE WHEN is_sec THEN _uom END AS uom,
       round_even((CASE WHEN transaction_type IN ('withdrawal', 'transfer-cash-out',
            'transfer-security-out', 'internal-transfer-cash-out', 'internal-transfer-security-out')
            THEN -vt ELSE vt END) * 10000, 0) / 10000 + 0.0 AS value_trade_currency,
       round_even((CASE WHEN transaction_type IN ('withdrawal', 'transfer-cash-out',
            'transfer-security-out', 'internal-transfer-cash-out', 'internal-transfer-security-out')
            THEN -vc ELSE vc END) * 10000, 0) / 10000 + 0.0 AS value_cad,
       round_even((CASE WHEN transaction_type IN ('withdrawal', 'transfer-cash-out',
            'transfer-security-out', 'internal-transfer-cash-out', 'internal-transfer-security-out')
            THEN -vu ELSE vu END) * 10000, 0) / 10000 + 0.0 AS value_usd
FROM vals
