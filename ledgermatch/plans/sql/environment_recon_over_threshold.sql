-- Environment comparison rows where any metric differs by more than 1.
SELECT * FROM ({ENVIRONMENT_RECON}) r WHERE false  OR net_deposits_diff > 1 OR net_additions_diff > 1 OR gain_diff > 1 OR fees_diff > 1 OR expenses_diff > 1 OR market_value_eop_diff > 1 OR total_return_diff > 1
