-- Differences between the break reports known at 09:00 UTC and the final ones.
WITH published AS (
    SELECT snapshot_date, account_id, security_id, max(units_diff) AS units, max(mv_diff) AS mv
    FROM ({BREAKS_KNOWN}) b GROUP BY ALL
), final AS (
    SELECT snapshot_date, account_id, security_id, max(units_diff) AS units, max(mv_diff) AS mv
    FROM ({BREAKS_ALL}) b GROUP BY ALL
), compared AS (
    SELECT coalesce(p.snapshot_date, f.snapshot_date) AS snapshot_date,
           coalesce(p.account_id, f.account_id) AS account_id, coalesce(p.security_id, f.security_id) AS security_id,
           CASE WHEN f.snapshot_date IS NULL THEN 'withdrawn' WHEN p.snapshot_date IS NULL THEN 'added'
                WHEN round_even(abs(coalesce(f.units, 0) - coalesce(p.units, 0)), 2) >= 0.10
                  OR round_even(abs(coalesce(f.mv, 0) - coalesce(p.mv, 0)), 2) >= 10 THEN 'changed' END AS change,
           p.units AS units_diff_published, f.units AS units_diff_final,
           p.mv AS mv_diff_published, f.mv AS mv_diff_final
    FROM published p FULL JOIN final f ON p.snapshot_date = f.snapshot_date
     AND p.account_id IS NOT DISTINCT FROM f.account_id AND p.security_id IS NOT DISTINCT FROM f.security_id
)
SELECT * FROM compared WHERE change IS NOT NULL
