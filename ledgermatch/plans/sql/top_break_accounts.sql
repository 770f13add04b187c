-- The twenty accounts with the largest total MV difference among today's breaks.
SELECT CAST(row_number() OVER (ORDER BY mv_diff_total DESC, account_id ASC NULLS LAST) AS INTEGER) AS rank,
       account_id, break_rows, mv_diff_total
FROM (SELECT account_id, count(*) AS break_rows,
             coalesce(sum(coalesce(mv_diff, 0)), 0.0) AS mv_diff_total
      FROM ({BREAKS_TODAY}) b GROUP BY account_id) x
ORDER BY mv_diff_total DESC, account_id ASC NULLS LAST
LIMIT 20
