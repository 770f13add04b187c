-- Accounts whose client or household cannot be resolved, one row per reason.
WITH a AS (SELECT DISTINCT account_code, account_name, custodian_name, client_code FROM accounts),
c AS (SELECT DISTINCT client_id, household_id FROM client_households),
j AS (SELECT a.*, c.client_id, c.household_id FROM a LEFT JOIN c ON a.client_code = c.client_id)
SELECT DISTINCT account_code, 'no_client_code' AS issue FROM j WHERE client_code IS NULL
UNION ALL
SELECT DISTINCT account_code, 'unknown_client' FROM j WHERE client_code IS NOT NULL AND client_id IS NULL
UNION ALL
SELECT DISTINCT account_code, 'no_household' FROM j WHERE client_id IS NOT NULL AND household_id IS NULL
UNION ALL
SELECT account_code, 'conflicting_rows' FROM (SELECT DISTINCT * FROM accounts) x
GROUP BY account_code HAVING count(*) >= 2
