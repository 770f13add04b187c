-- Signed, flagged NAV comparison of candidate against production.
SELECT * FROM ({NAV_REGRESSION}) r
