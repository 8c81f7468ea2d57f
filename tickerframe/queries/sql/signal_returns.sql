-- uses: predict_direction, master_dataset
SELECT
    model, symbol, count(*) AS day_count, count(*) FILTER (prediction = 1) AS days_called_up,
    product(1 + prediction * daily_return) - 1 AS signal_return, product(1 + daily_return) - 1 AS holding_return
FROM predict_direction JOIN master_dataset USING (symbol, date)
GROUP BY model, symbol
