-- uses: source_lines=history_and_feed_lines, daily_rollup
SELECT * FROM daily_rollup
