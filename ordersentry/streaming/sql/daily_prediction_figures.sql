SELECT date_trunc('day', created_at)::TIMESTAMP AS window_start, count(*) AS total_predictions,
       100 * avg(risk_probability) AS avg_risk_percent,
       count(*) FILTER (risk_probability >= 0.7) AS high_risk_count
FROM prediction_logs
GROUP BY 1
