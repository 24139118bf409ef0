-- Every line of the feed; doc is null unless the line is a JSON object.
SELECT 'br_responses' AS feed, *, try(CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END) AS doc
FROM br_responses
