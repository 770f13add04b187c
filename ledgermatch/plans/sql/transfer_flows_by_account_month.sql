-- Monthly USD inflows, outflows and unvalued transfers per account.
SELECT account, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS transfers,
       coalesce(sum(value_usd) FILTER (WHERE value_usd > 0), 0.0) AS inflow_usd,
       coalesce(sum(value_usd) FILTER (WHERE value_usd < 0), 0.0) AS outflow_usd,
       coalesce(sum(value_usd) FILTER (WHERE value_usd > 0), 0.0)
         + coalesce(sum(value_usd) FILTER (WHERE value_usd < 0), 0.0) AS net_usd,
       count(*) FILTER (WHERE value_usd IS NULL) AS unvalued
FROM ({TRANSFER_VALUES_USD}) v GROUP BY ALL
