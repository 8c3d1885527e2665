-- uses: rule_checks
SELECT rule, count(*) FILTER (fired) AS order_count,
       avg(problematic_order) FILTER (fired) AS problematic_rate,
       problematic_rate / nullif(avg(problematic_order), 0) AS lift
FROM rule_checks
GROUP BY rule
