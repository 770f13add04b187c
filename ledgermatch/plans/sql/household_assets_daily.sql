-- Custodian market value per day and household, in USD and CAD.
WITH master AS (
    SELECT security_id, min(currency) AS currency FROM securities GROUP BY security_id
), rates AS (
    SELECT rate_date, foreign_name, rate FROM ({FX_FILLED}) f WHERE base_name = 'USD'
), valued AS (
    SELECT l.snapshot_date, l.account_code,
           l.mv_local / nullif(CASE WHEN m.currency = 'USD' THEN 1 ELSE r.rate END, 0) AS usd
    FROM custodian_lots l LEFT JOIN master m USING (security_id)
    LEFT JOIN rates r ON r.rate_date = l.snapshot_date AND r.foreign_name = m.currency
), homes AS (
    SELECT DISTINCT a.account_code, c.household_id
    FROM accounts a JOIN client_households c ON a.client_code = c.client_id WHERE c.household_id IS NOT NULL
), summed AS (
    SELECT v.snapshot_date, h.household_id, count(DISTINCT v.account_code) AS accounts,
           coalesce(sum(usd), 0) AS value_usd, count(*) - count(usd) AS unvalued_lots
    FROM valued v LEFT JOIN homes h USING (account_code) GROUP BY ALL
)
SELECT snapshot_date, household_id, accounts, value_usd, value_usd * r.rate AS value_cad, unvalued_lots
FROM summed LEFT JOIN rates r ON r.rate_date = snapshot_date AND r.foreign_name = 'CAD'
