-- Changes of custodian units between snapshots that no transaction explains.
WITH periods AS (
    SELECT * FROM (SELECT snapshot_date AS closed, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS opened
                   FROM (SELECT DISTINCT snapshot_date FROM custodian_lots))
    WHERE opened IS NOT NULL
), parts AS (
    SELECT closed, account_code, security_id, "current" AS opening, 0 AS moved, 0 AS closing
    FROM custodian_lots JOIN periods ON snapshot_date = opened
    UNION ALL
    SELECT closed, account_code, security_id, 0, 0, "current" FROM custodian_lots JOIN periods ON snapshot_date = closed
    UNION ALL
    SELECT closed, account_code, security_id1, 0,
           CASE WHEN transaction_code IN ('by', 'ti') THEN quantity
                WHEN transaction_code IN ('sl', 'to') THEN -quantity END, 0
    FROM ({CURRENT_TXNS}) t JOIN periods ON trade_date > opened AND trade_date <= closed
    WHERE security_id1 IS NOT NULL
), totals AS (
    SELECT closed, account_code, security_id, coalesce(sum(opening::DECIMAL(38, 10)), 0)::DOUBLE AS opening,
           coalesce(sum(moved::DECIMAL(38, 10)), 0)::DOUBLE AS moved,
           coalesce(sum(closing::DECIMAL(38, 10)), 0)::DOUBLE AS closing
    FROM parts
    WHERE security_id NOT IN (SELECT security_id FROM securities WHERE security_type_code = 'ca')
    GROUP BY ALL
)
SELECT closed AS snapshot_date, account_code, security_id, round_even(opening, 3) AS opening_units,
       round_even(moved, 3) AS moved_units, round_even(closing, 3) AS closing_units,
       round_even(closing - opening - moved, 3) AS unexplained_units
FROM totals WHERE round_even(closing - opening - moved, 3) <> 0
