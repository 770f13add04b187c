-- Previous snapshot's breaks whose (account, security) no longer breaks today.
WITH c AS ({BREAKS_TODAY}), p AS ({BREAKS_PREVIOUS})
SELECT p.* FROM p ANTI JOIN c
  ON p.account_id IS NOT DISTINCT FROM c.account_id
 AND p.security_id IS NOT DISTINCT FROM c.security_id
