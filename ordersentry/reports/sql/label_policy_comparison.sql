-- uses: label_signals
WITH marks AS (
    SELECT problematic_order,
           label_problematic_status AS status,
           greatest(label_problematic_status, label_severe_delivery_delay)
               AS status_or_severe_delay,
           (s.risk_score >= 2)::INT AS risk_score
    FROM label_signals s
)
SELECT policy, sum(marked)::BIGINT AS problematic_count,
       count(*) FILTER (marked > problematic_order) AS added_count,
       avg(marked) AS problematic_ratio,
       CASE WHEN problematic_ratio < 0.1 THEN 'severe' WHEN problematic_ratio < 0.3 THEN 'mild'
            ELSE 'ok' END AS balance
FROM marks UNPIVOT (marked FOR policy IN (status, status_or_severe_delay, risk_score))
GROUP BY policy
