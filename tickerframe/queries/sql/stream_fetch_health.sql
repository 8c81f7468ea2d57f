-- uses: parsed_responses
SELECT
    fetched_at::DATE AS fetch_date,
    CASE
        WHEN len(items) > 0 THEN 'ok'
        WHEN len(items) = 0 THEN 'empty'
        WHEN status = 200 THEN 'malformed'
        WHEN status != 200 THEN 'refused'
        ELSE 'no_answer'
    END AS outcome,
    count(*) AS response_count,
    coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM parsed_responses
GROUP BY fetch_date, outcome
