-- Gain and return of each account between snapshots.
WITH periods AS (
    SELECT * FROM (SELECT snapshot_date AS closed, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS opened
                   FROM (SELECT DISTINCT snapshot_date FROM custodian_lots))
    WHERE opened IS NOT NULL
), master AS (
    SELECT security_id, min(currency) AS currency FROM securities GROUP BY security_id
), rates AS (
    SELECT rate_date, foreign_name, rate FROM ({FX_FILLED}) f WHERE base_name = 'USD'
), held AS (
    SELECT l.snapshot_date, l.account_code,
           coalesce(sum(l.mv_local / nullif(CASE WHEN m.currency = 'USD' THEN 1 ELSE r.rate END, 0)), 0) AS usd
    FROM custodian_lots l LEFT JOIN master m USING (security_id)
    LEFT JOIN rates r ON r.rate_date = l.snapshot_date AND r.foreign_name = m.currency
    GROUP BY ALL
), flows AS (
    SELECT closed, account_code,
           CASE WHEN transaction_code IN ('dp', 'ti') THEN abs(amount) ELSE -abs(amount) END
           / nullif(CASE WHEN currency = 'USD' THEN 1 ELSE rate END, 0) AS usd
    FROM ({CURRENT_TXNS}) t JOIN periods ON trade_date > opened AND trade_date <= closed
    LEFT JOIN rates ON rate_date = trade_date AND foreign_name = currency
    WHERE transaction_code IN ('dp', 'ti', 'wd', 'to')
), parts AS (
    SELECT closed, account_code, usd AS opening, 0 AS flow, 0 AS closing, 0 AS unvalued
    FROM held JOIN periods ON snapshot_date = opened
    UNION ALL SELECT closed, account_code, 0, 0, usd, 0 FROM held JOIN periods ON snapshot_date = closed
    UNION ALL SELECT closed, account_code, 0, coalesce(usd, 0), 0, (usd IS NULL)::INT FROM flows
), daily AS (
    SELECT closed, account_code, sum(opening) AS opening, sum(flow) AS flow, sum(closing) AS closing,
           sum(unvalued)::BIGINT AS unvalued_flows
    FROM parts GROUP BY ALL
), returns AS (
    SELECT *, closing - opening - flow AS gain,
           CASE WHEN opening + flow >= 1 THEN (closing - opening - flow) / (opening + flow) END AS ret
    FROM daily
)
SELECT closed AS snapshot_date, account_code, round_even(opening, 2) AS opening_usd, round_even(flow, 2) AS net_flows_usd,
       round_even(closing, 2) AS closing_usd, round_even(gain, 2) AS gain_usd, round_even(ret, 6) AS daily_return,
       round_even(product(1 + ret) OVER (PARTITION BY account_code ORDER BY closed) - 1, 6) AS linked_return,
       unvalued_flows
FROM returns
