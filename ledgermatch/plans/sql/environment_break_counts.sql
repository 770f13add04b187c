-- Months per entity where each NAV metric differs by more than 1.
SELECT entity_id , count(*) FILTER (WHERE net_deposits_diff > 1) AS net_deposits_breaks, count(*) FILTER (WHERE net_additions_diff > 1) AS net_additions_breaks, count(*) FILTER (WHERE gain_diff > 1) AS gain_breaks, count(*) FILTER (WHERE fees_diff > 1) AS fees_breaks, count(*) FILTER (WHERE expenses_diff > 1) AS expenses_breaks, count(*) FILTER (WHERE market_value_eop_diff > 1) AS market_value_eop_breaks, count(*) FILTER (WHERE total_return_diff > 1) AS total_return_breaks FROM ({ENVIRONMENT_RECON}) r GROUP BY entity_id
