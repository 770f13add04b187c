-- Daily CAD per USD cross rate, gap-filled.
SELECT d.rate_date, c.rate AS cross_rate
FROM (SELECT DISTINCT rate_date FROM ({FX_FILLED}) f WHERE base_name = 'USD') d
LEFT JOIN (SELECT rate_date, rate FROM ({FX_FILLED}) f
           WHERE base_name = 'USD' AND foreign_name = 'CAD') c ON c.rate_date = d.rate_date
