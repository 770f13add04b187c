-- Custodian rows arriving after 09:00 UTC of their snapshot date, per date.
SELECT snapshot_date, count(*) AS row_count,
       count(*) FILTER (WHERE loaded_at > CAST(snapshot_date AS TIMESTAMP) + INTERVAL 9 HOUR) AS late_rows,
       count(DISTINCT account_code) FILTER (
           WHERE loaded_at > CAST(snapshot_date AS TIMESTAMP) + INTERVAL 9 HOUR) AS accounts_late,
       CASE WHEN count(*) FILTER (WHERE loaded_at > CAST(snapshot_date AS TIMESTAMP) + INTERVAL 9 HOUR) > 0
            THEN (epoch_us(max(loaded_at)::TIMESTAMP)
                  - epoch_us(CAST(snapshot_date AS TIMESTAMP) + INTERVAL 9 HOUR)) / 3.6e9
            ELSE 0.0 END AS max_delay_hours
FROM custodian_lots GROUP BY snapshot_date
