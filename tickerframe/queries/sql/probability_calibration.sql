-- uses: predict_direction
SELECT
    model, least(floor(round(10 * probability, 9)) + 1, 10)::INTEGER AS band_no, count(*) AS row_count,
    avg(probability) AS mean_probability, avg(label) AS up_rate, avg(pow(probability - label, 2)) AS brier_score
FROM predict_direction
GROUP BY model, band_no
