-- uses: accepted_lines, ingest_bars, rejected_bars, clean_features, ingest_news
WITH contested AS (SELECT symbol FROM accepted_lines GROUP BY symbol, date HAVING count(DISTINCT line_id) > 1),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM ingest_bars WHERE symbol = tickers.symbol) AS bar_count,
        (SELECT count(*) FROM rejected_bars WHERE symbol = tickers.symbol) AS rejected_count,
        (SELECT count(*) FROM contested WHERE symbol = tickers.symbol) AS repeated_dates,
        (SELECT count(*) FROM clean_features WHERE symbol = tickers.symbol) AS clean_count,
        (SELECT count(*) FROM ingest_news WHERE symbol = tickers.symbol) AS article_count
    FROM tickers
)
SELECT
    symbol,
    CASE
        WHEN bar_count = 0 THEN 'no_prices'
        WHEN NOT modelled THEN 'not_modelled'
        WHEN symbol NOT IN (SELECT symbol FROM sectors) THEN 'no_sector'
        WHEN clean_count = 0 THEN 'no_benchmark'
        WHEN article_count = 0 THEN 'no_news'
        WHEN rejected_count > 0 THEN 'bad_input'
        ELSE 'ok'
    END AS status,
    * EXCLUDE (symbol, modelled)
FROM counted
