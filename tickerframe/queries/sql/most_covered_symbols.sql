SELECT
    strftime(date, '%Y-%m') AS news_month, symbol,
    (sum(count(*)) OVER (PARTITION BY news_month))::BIGINT AS month_rows, count(*) AS article_estimate
FROM news_articles
GROUP BY news_month, symbol
QUALIFY 100 * article_estimate >= month_rows
