-- Book against custodian market value per household for today.
WITH ah AS (
    SELECT DISTINCT a.account_code, c.household_id
    FROM (SELECT DISTINCT account_code, client_code FROM accounts) a
    JOIN (SELECT DISTINCT client_id, household_id FROM client_households) c
      ON a.client_code = c.client_id
    WHERE c.household_id IS NOT NULL
)
SELECT ah.household_id, count(DISTINCT r.account_id) AS accounts,
       coalesce(sum(r.mv_book), 0.0) AS mv_book, coalesce(sum(r.mv_custodian), 0.0) AS mv_custodian,
       coalesce(sum(r.mv_book), 0.0) - coalesce(sum(r.mv_custodian), 0.0) AS mv_gap
FROM ({RECON_TODAY}) r LEFT JOIN ah ON r.account_id = ah.account_code
GROUP BY ah.household_id
