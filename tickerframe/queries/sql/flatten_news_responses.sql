-- uses: parsed_responses
WITH elements AS (
    SELECT response_id, (generate_subscripts(items, 1) - 1)::INTEGER AS item_no, symbol, unnest(items) AS item
    FROM parsed_responses
),
dated AS (
    SELECT *, try_cast(item ->> 'datetime' AS BIGINT) AS seconds
    FROM elements
    WHERE json_type(item, 'datetime') IN ('BIGINT', 'UBIGINT')
)
SELECT
    response_id, item_no, symbol,
    make_timestamp(seconds * 1000000)::DATE AS date,
    timezone('America/New_York', to_timestamp(seconds))::DATE AS new_york_date,
    coalesce(item ->> 'headline', '') AS headline,
    coalesce(item ->> 'summary', '') AS summary
FROM dated
WHERE seconds BETWEEN 0 AND 4102444800
