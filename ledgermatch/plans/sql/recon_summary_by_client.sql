-- Break counts per client and household.
SELECT client_id, household_id, sum(positions)::BIGINT AS positions, sum(units_breaks)::BIGINT AS units_breaks, sum(price_breaks)::BIGINT AS price_breaks, sum(mv_breaks)::BIGINT AS mv_breaks, sum(any_breaks)::BIGINT AS any_breaks FROM ({SUMMARY_JOINED}) j
WHERE client_id IS NOT NULL AND household_id IS NOT NULL GROUP BY client_id, household_id
