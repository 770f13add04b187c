-- Fees charged to production accounts against those of their schedules.
WITH tiers AS (
    SELECT account_code, valid_from, lower_bound, arg_max(annual_rate, tier_id) AS rate
    FROM fee_schedules
    WHERE account_code IS NOT NULL AND valid_from IS NOT NULL AND lower_bound IS NOT NULL AND annual_rate IS NOT NULL
    GROUP BY ALL
), bands AS (
    SELECT *, lead(lower_bound) OVER (PARTITION BY account_code, valid_from ORDER BY lower_bound) AS upper_bound
    FROM tiers
), series AS (
    SELECT row_number() OVER () AS n, * FROM (
        SELECT DISTINCT * FROM nav_series WHERE environment = 'production' AND level = 'account')
), dated AS (
    SELECT s.*, (SELECT max(valid_from) FROM tiers t
                 WHERE t.account_code = s.entity_id AND t.valid_from <= s.period_end) AS schedule_from
    FROM series s
), fees AS (
    SELECT d.n, sum(greatest(least(d.market_value_eop, coalesce(b.upper_bound, d.market_value_eop))
                             - b.lower_bound, 0) * b.rate) / 12 AS fee
    FROM dated d JOIN bands b ON b.account_code = d.entity_id AND b.valid_from = d.schedule_from
    WHERE d.market_value_eop IS NOT NULL GROUP BY d.n
)
SELECT entity_id, period_end, market_value_eop, schedule_from, fee AS expected_fee,
       -fees AS charged_fee, -fees - fee AS difference
FROM dated LEFT JOIN fees USING (n)
