-- Daily USD-based FX rates on every calendar day, carried forward.
SELECT rate_date, foreign_name, rate, quoted FROM ({FX_FILLED}) f WHERE base_name = 'USD'
