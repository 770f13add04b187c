-- Prices carried forward per security over the observed market dates only.
SELECT * FROM ({PRICES_FILLED}) p
