-- uses: source_lines=punctual_feed_lines, daily_rollup
SELECT * FROM daily_rollup
