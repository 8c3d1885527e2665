-- uses: segment_totals
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY risk_rate DESC, segment)::INT
           AS risk_rank,
       segment,
       CASE WHEN dimension = 'category' THEN replace(array_to_string(
           [if(regexp_matches(segment[i - 1], '\pL'), lower(segment[i]), upper(segment[i]))
            FOR i IN range(1, length(segment) + 1)], ''), '_', ' ')
       ELSE segment END AS display_name,
       total_orders,
       floor(10000 * problems / total_orders + 0.5) / 100 AS risk_percentage
FROM segment_totals
WHERE total_orders >= if(dimension = 'seller', 20, 50)
  AND NOT (dimension = 'category' AND segment = 'unknown')
QUALIFY risk_rank <= 10
