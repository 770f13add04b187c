WITH b AS (SELECT DISTINCT entity_id, period_end, net_deposits, net_additions, gain, fees, expenses, market_value_eop, total_return FROM nav_series
           WHERE environment = 'production' AND level = 'account'),
t AS (SELECT DISTINCT entity_id, period_end, net_deposits, net_additions, gain, fees, expenses, market_value_eop, total_return FROM nav_series
      WHERE environment = 'staging' AND level = 'account'),
b2 AS (SELECT * FROM b WHERE entity_id IN (SELECT entity_id FROM t)),
t2 AS (SELECT * FROM t WHERE entity_id IN (SELECT entity_id FROM b))
SELECT coalesce(b.entity_id, t.entity_id) AS entity_id,
       coalesce(b.period_end, t.period_end) AS period_end , coalesce(b.net_deposits, 0) AS net_deposits_base, coalesce(t.net_deposits, 0) AS net_deposits_target, round_even(abs(coalesce(b.net_deposits, 0) - coalesce(t.net_deposits, 0)) * 10000, 0) / 10000 AS net_deposits_diff, coalesce(b.net_additions, 0) AS net_additions_base, coalesce(t.net_additions, 0) AS net_additions_target, round_even(abs(coalesce(b.net_additions, 0) - coalesce(t.net_additions, 0)) * 10000, 0) / 10000 AS net_additions_diff, coalesce(b.gain, 0) AS gain_base, coalesce(t.gain, 0) AS gain_target, round_even(abs(coalesce(b.gain, 0) - coalesce(t.gain, 0)) * 10000, 0) / 10000 AS gain_diff, coalesce(b.fees, 0) AS fees_base, coalesce(t.fees, 0) AS fees_target, round_even(abs(coalesce(b.fees, 0) - coalesce(t.fees, 0)) * 10000, 0) / 10000 AS fees_diff, coalesce(b.expenses, 0) AS expenses_base, coalesce(t.expenses, 0) AS expenses_target, round_even(abs(coalesce(b.expenses, 0) - coalesce(t.expenses, 0)) * 10000, 0) / 10000 AS expenses_diff, coalesce(b.market_value_eop, 0) AS market_value_eop_base, coalesce(t.market_value_eop, 0) AS market_value_eop_target, round_even(abs(coalesce(b.market_value_eop, 0) - coalesce(t.market_value_eop, 0)) * 10000, 0) / 10000 AS market_value_eop_diff, coalesce(b.total_return, 0) AS total_return_base, coalesce(t.total_return, 0) AS total_return_target, round_even(abs(coalesce(b.total_return, 0) - coalesce(t.total_return, 0)) * 10000, 0) / 10000 AS total_return_diff
FROM b2 b FULL OUTER JOIN t2 t
  ON b.entity_id IS NOT DISTINCT FROM t.entity_id AND b.period_end IS NOT DISTINCT FROM t.period_end
WHERE coalesce(b.period_end, t.period_end) IS NULL
   OR coalesce(b.period_end, t.period_end) <> DATE '2020-12-31'
