-- Regression rows with at least one unreconciled metric.
SELECT * FROM ({NAV_REGRESSION}) r WHERE false  OR NOT net_deposits_reconciled OR NOT net_additions_reconciled OR NOT gain_reconciled OR NOT fees_reconciled OR NOT expenses_reconciled OR NOT market_value_eop_reconciled OR NOT total_return_reconciled
