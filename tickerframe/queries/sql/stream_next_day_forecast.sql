-- uses: next_day_forecast
SELECT * EXCLUDE (stale) FROM next_day_forecast
