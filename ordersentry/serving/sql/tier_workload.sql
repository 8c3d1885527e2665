-- uses: risk_tiers
WITH levels(policy, risk_level, from_probability, recommended_action) AS (
    VALUES ('api', 'Low', 0::DOUBLE, 'Standard Process'),
           ('api', 'Medium', 0.4, 'Monitor'),
           ('api', 'High', 0.7, 'Manual Review'),
           ('ui', 'Low', 0, 'Normal flow'),
           ('ui', 'Medium', 0.3, 'Monitor order'),
           ('ui', 'High', 0.55, 'Seller confirmation + delivery follow-up'),
           ('ui', 'Critical', 0.75, 'Manual review before order proceeds')
), given AS (
    SELECT log_id, 'api' AS policy, api_level AS risk_level FROM risk_tiers
    UNION ALL SELECT log_id, 'ui', ui_level FROM risk_tiers
)
SELECT policy, risk_level, from_probability, recommended_action, count(log_id) AS prediction_count,
       prediction_count / (SELECT nullif(count(*), 0) FROM risk_tiers) AS share
FROM levels LEFT JOIN given USING (policy, risk_level)
GROUP BY 1, 2, 3, 4
