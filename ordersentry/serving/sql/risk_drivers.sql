-- uses: rule_checks
SELECT order_id, coalesce(string_agg(rule, ',' ORDER BY place) FILTER (fired), '') AS drivers,
       (count(*) FILTER (fired))::INT AS driver_count
FROM rule_checks
GROUP BY order_id
