-- Today's breaks whose (account, security) did not break on the previous snapshot.
WITH c AS ({BREAKS_TODAY}), p AS ({BREAKS_PREVIOUS})
SELECT c.* FROM c ANTI JOIN p
  ON p.account_id IS NOT DISTINCT FROM c.account_id
 AND p.security_id IS NOT DISTINCT FROM c.security_id
