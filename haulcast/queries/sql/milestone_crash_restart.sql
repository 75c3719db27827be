-- uses: ledger_after_runs, consecutive_runs
SELECT l.* EXCLUDE (feed), watermark_after
FROM ledger_after_runs l
JOIN consecutive_runs USING (feed)
WHERE feed = 'milestone' AND run_no = 1
