-- Today's reconciliation, judged by the tolerances of each asset group.
WITH limits(category, tolerance_group, units_tolerance, price_tolerance, mv_tolerance) AS (
    VALUES ('Cashlike', 'cash', 0.01::DOUBLE, 0.01::DOUBLE, 0.01::DOUBLE),
           ('Marketable', 'marketable', 0.1, 0.01, 10),
           ('Non Marketable', 'private', 0.1, 0.01, 50),
           ('True PE', 'private', 0.1, 0.01, 50)
), judged AS (
    SELECT r.* REPLACE (coalesce(units_diff < units_tolerance, true) AS units_reconciled,
                        coalesce(price_diff < price_tolerance, true) AS price_reconciled,
                        mv_diff < mv_tolerance AS mv_reconciled),
           tolerance_group, units_tolerance, price_tolerance, mv_tolerance
    FROM ({RECON_TODAY}) r JOIN limits USING (category)
)
SELECT *, units_reconciled AND mv_reconciled AS reconciled FROM judged
