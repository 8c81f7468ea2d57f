-- Every response with the elements of its body, which are null unless it is usable.
WITH documents AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc FROM news_responses),
arrays AS (SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS elements FROM documents)
SELECT *, CASE WHEN len(list_filter(elements, lambda item: json_type(item) != 'OBJECT')) = 0 THEN elements END AS items
FROM arrays
