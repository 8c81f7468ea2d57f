-- uses: clean_features
SELECT symbol, strftime(date, '%Y-%m-%d') AS day_text, epoch(date)::BIGINT AS epoch_seconds, close FROM clean_features
