SELECT g.*, h.account_name, h.custodian_name, h.client_id, h.household_id
FROM ({SUMMARY_GRID}) g
LEFT JOIN (
    SELECT a.account_code, a.account_name, a.custodian_name, c.client_id, c.household_id
    FROM (SELECT DISTINCT account_code, account_name, custodian_name, client_code FROM accounts) a
    LEFT JOIN (SELECT DISTINCT client_id, household_id FROM client_households) c
      ON a.client_code = c.client_id
) h ON g.account_id = h.account_code
