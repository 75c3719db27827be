-- uses: run_outcomes
SELECT * EXCLUDE (feed) FROM run_outcomes WHERE feed = 'milestone'
