-- uses: daily_activity
FROM daily_activity
