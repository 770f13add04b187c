WITH nc AS ({BREAKS_TODAY}), np AS ({BREAKS_PREVIOUS})
SELECT DISTINCT nc.account_id, nc.security_id,
       CASE WHEN nc.security_id = 'USD' THEN '03B23496-1E71-4F15-261F-20095D3E77FC'
            ELSE nc.security_id END AS lookup_id
FROM nc ANTI JOIN np
  ON np.account_id IS NOT DISTINCT FROM nc.account_id
 AND np.security_id IS NOT DISTINCT FROM nc.security_id
