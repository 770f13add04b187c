-- Break counts per household.
SELECT household_id, sum(positions)::BIGINT AS positions, sum(units_breaks)::BIGINT AS units_breaks, sum(price_breaks)::BIGINT AS price_breaks, sum(mv_breaks)::BIGINT AS mv_breaks, sum(any_breaks)::BIGINT AS any_breaks FROM ({SUMMARY_JOINED}) j
WHERE household_id IS NOT NULL GROUP BY household_id
