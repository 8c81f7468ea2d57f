-- uses: clean_features
SELECT
    *,
    row_number() OVER (ORDER BY round(excess_total, 9) DESC, symbol) AS overall_rank,
    row_number() OVER (PARTITION BY sector ORDER BY round(excess_total, 9) DESC, symbol) AS sector_rank
FROM (
    SELECT
        symbol, sector,
        product(1 + coalesce(daily_return, 0)) - 1 AS total_return,
        product(1 + coalesce(market_return, 0)) - 1 AS market_total_return,
        product(1 + coalesce(sector_return, 0)) - 1 AS sector_total_return,
        total_return - market_total_return AS excess_total
    FROM clean_features JOIN sectors USING (symbol)
    GROUP BY symbol, sector
)
