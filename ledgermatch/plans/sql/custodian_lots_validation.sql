-- Custodian lot rows breaking the feed's rules, with the rules broken in order.
WITH r AS (SELECT snapshot_date, position_date, account_code, security_id, "current", price,
                  mv_local, loaded_at, count(*) AS copies FROM custodian_lots GROUP BY ALL),
f AS (
    SELECT r.*, list_filter([
        CASE WHEN position_date IS NULL THEN 'null_position_date' END,
        CASE WHEN "current" IS NULL THEN 'null_units' END,
        CASE WHEN mv_local IS NULL THEN 'null_mv' END,
        CASE WHEN position_date IS NOT NULL AND position_date <> snapshot_date THEN 'stale_date' END,
        CASE WHEN security_id NOT IN (SELECT security_id FROM securities WHERE security_id IS NOT NULL)
                  OR security_id IS NULL THEN 'unknown_security' END,
        CASE WHEN account_code NOT IN (SELECT account_code FROM accounts WHERE account_code IS NOT NULL)
                  OR account_code IS NULL THEN 'unknown_account' END,
        CASE WHEN copies > 1 THEN 'repeated' END], lambda x: x IS NOT NULL) AS rules
    FROM r
)
SELECT * FROM f WHERE len(rules) > 0
