-- uses: risk_tiers
SELECT log_id, row_number() OVER (ORDER BY created_at DESC, log_id DESC)::INT AS recency_rank,
       created_at, input_data, risk_probability, prediction,
       if(prediction = 1, 'Problematic Order', 'Normal Order') AS decision,
       api_level AS risk_level, api_action AS recommended_action
FROM prediction_logs JOIN risk_tiers USING (log_id, risk_probability)
QUALIFY recency_rank <= 50
