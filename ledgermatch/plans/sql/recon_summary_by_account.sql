-- Break counts per fully-resolved account.
SELECT account_id, account_name, custodian_name, client_id, household_id, sum(positions)::BIGINT AS positions, sum(units_breaks)::BIGINT AS units_breaks, sum(price_breaks)::BIGINT AS price_breaks, sum(mv_breaks)::BIGINT AS mv_breaks, sum(any_breaks)::BIGINT AS any_breaks
FROM ({SUMMARY_JOINED}) j
WHERE account_id IS NOT NULL AND account_name IS NOT NULL AND custodian_name IS NOT NULL
  AND client_id IS NOT NULL AND household_id IS NOT NULL
GROUP BY account_id, account_name, custodian_name, client_id, household_id
