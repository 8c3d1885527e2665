-- uses: model_features
WITH requests AS (
    SELECT request_id, count(*) AS deliveries,
           any_value(CASE WHEN json_valid(request_body) THEN request_body END) AS body
    FROM score_requests GROUP BY request_id
), keyed AS (
    SELECT *, (SELECT list(feature) FROM model_features) AS needed,
           CASE WHEN json_type(body, '$.input_data') = 'OBJECT'
                THEN list_distinct(json_keys(body, '$.input_data')) END AS sent
    FROM requests
)
SELECT request_id, deliveries,
       CASE WHEN sent IS NULL THEN 'malformed' WHEN list_has_all(sent, needed) THEN 'accepted'
            ELSE 'missing_features' END AS status,
       CASE WHEN sent IS NOT NULL THEN coalesce(array_to_string(
           list_sort([k FOR k IN needed IF NOT list_contains(sent, k)]), ','), '') END
           AS missing_columns,
       CASE WHEN sent IS NOT NULL THEN coalesce(array_to_string(
           list_sort([k FOR k IN sent IF NOT list_contains(needed, k)]), ','), '') END
           AS extra_columns
FROM keyed
