SELECT log_id, risk_probability,
       CASE WHEN risk_probability >= 0.7 THEN 'High' WHEN risk_probability >= 0.4 THEN 'Medium'
            ELSE 'Low' END AS api_level,
       CASE api_level WHEN 'High' THEN 'Manual Review' WHEN 'Medium' THEN 'Monitor'
            ELSE 'Standard Process' END AS api_action,
       CASE WHEN risk_probability < 0.3 THEN 'Low' WHEN risk_probability < 0.55 THEN 'Medium'
            WHEN risk_probability < 0.75 THEN 'High' ELSE 'Critical' END AS ui_level,
       CASE ui_level WHEN 'Low' THEN 'Normal flow' WHEN 'Medium' THEN 'Monitor order'
            WHEN 'High' THEN 'Seller confirmation + delivery follow-up'
            ELSE 'Manual review before order proceeds' END AS ui_action
FROM prediction_logs
