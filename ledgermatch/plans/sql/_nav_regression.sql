WITH b AS (SELECT DISTINCT entity_id, period_end, net_deposits, net_additions, gain, fees, expenses, market_value_eop, total_return FROM nav_series
           WHERE environment = 'production' AND level = 'account'),
t AS (SELECT DISTINCT entity_id, period_end, net_deposits, net_additions, gain, fees, expenses, market_value_eop, total_return FROM nav_series
      WHERE environment = 'candidate' AND level = 'account')
SELECT coalesce(b.period_end, t.period_end) AS period_end,
       coalesce(b.entity_id, t.entity_id) AS entity_id , coalesce(b.net_deposits, 0) AS net_deposits_base, coalesce(t.net_deposits, 0) AS net_deposits_target, coalesce(t.net_deposits, 0) - coalesce(b.net_deposits, 0) AS net_deposits_diff, abs(coalesce(t.net_deposits, 0) - coalesce(b.net_deposits, 0)) < 0.01 AS net_deposits_reconciled, coalesce(b.net_additions, 0) AS net_additions_base, coalesce(t.net_additions, 0) AS net_additions_target, coalesce(t.net_additions, 0) - coalesce(b.net_additions, 0) AS net_additions_diff, abs(coalesce(t.net_additions, 0) - coalesce(b.net_additions, 0)) < 0.01 AS net_additions_reconciled, coalesce(b.gain, 0) AS gain_base, coalesce(t.gain, 0) AS gain_target, coalesce(t.gain, 0) - coalesce(b.gain, 0) AS gain_diff, abs(coalesce(t.gain, 0) - coalesce(b.gain, 0)) < 0.01 AS gain_reconciled, coalesce(b.fees, 0) AS fees_base, coalesce(t.fees, 0) AS fees_target, coalesce(t.fees, 0) - coalesce(b.fees, 0) AS fees_diff, abs(coalesce(t.fees, 0) - coalesce(b.fees, 0)) < 0.01 AS fees_reconciled, coalesce(b.expenses, 0) AS expenses_base, coalesce(t.expenses, 0) AS expenses_target, coalesce(t.expenses, 0) - coalesce(b.expenses, 0) AS expenses_diff, abs(coalesce(t.expenses, 0) - coalesce(b.expenses, 0)) < 0.01 AS expenses_reconciled, coalesce(b.market_value_eop, 0) AS market_value_eop_base, coalesce(t.market_value_eop, 0) AS market_value_eop_target, coalesce(t.market_value_eop, 0) - coalesce(b.market_value_eop, 0) AS market_value_eop_diff, abs(coalesce(t.market_value_eop, 0) - coalesce(b.market_value_eop, 0)) < 0.01 AS market_value_eop_reconciled, coalesce(b.total_return, 0) AS total_return_base, coalesce(t.total_return, 0) AS total_return_target, coalesce(t.total_return, 0) - coalesce(b.total_return, 0) AS total_return_diff, abs(coalesce(t.total_return, 0) - coalesce(b.total_return, 0)) < 0.0001 AS total_return_reconciled
FROM b FULL OUTER JOIN t
  ON b.entity_id IS NOT DISTINCT FROM t.entity_id AND b.period_end IS NOT DISTINCT FROM t.period_end
