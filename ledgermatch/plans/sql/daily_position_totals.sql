-- Custodian units and MV per folder date, account and security.
SELECT snapshot_date, account_code, security_id,
       coalesce(sum(CAST("current" AS DECIMAL(38, 10))), 0)::DOUBLE AS units,
       coalesce(sum(CAST(mv_local AS DECIMAL(38, 10))), 0)::DOUBLE AS mv
FROM custodian_lots GROUP BY snapshot_date, account_code, security_id
