-- Security IDs used by positions or transfers that the master does not know.
WITH used AS (
    SELECT 'book' AS source, instrument AS security_id, count(*) AS row_count,
           min(position_date) AS first_date, max(position_date) AS last_date
    FROM book_positions WHERE instrument IS NOT NULL AND instrument <> 'USD' GROUP BY instrument
    UNION ALL
    SELECT 'custodian', security_id, count(*), min(snapshot_date), max(snapshot_date)
    FROM custodian_lots WHERE security_id IS NOT NULL GROUP BY security_id
    UNION ALL
    SELECT 'transfers', security, count(*), min(trade_date), max(trade_date)
    FROM book_transfers WHERE security IS NOT NULL GROUP BY security
)
SELECT * FROM used WHERE security_id NOT IN (
    SELECT security_id FROM securities WHERE security_id IS NOT NULL)
