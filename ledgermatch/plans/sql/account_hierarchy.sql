-- Account to client to household map; the client comes from the client table.
SELECT a.account_code, a.account_name, a.custodian_name, c.client_id, c.household_id
FROM (SELECT DISTINCT account_code, account_name, custodian_name, client_code FROM accounts) a
LEFT JOIN (SELECT DISTINCT client_id, household_id FROM client_households) c
  ON a.client_code = c.client_id
