-- uses: flatten_news_responses
SELECT * EXCLUDE (new_york_date) FROM flatten_news_responses
