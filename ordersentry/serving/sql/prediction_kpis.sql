-- uses: prediction_history
SELECT 'all' AS scope, count(*) AS total_predictions,
       100 * avg(risk_probability) AS avg_risk_percent,
       count(*) FILTER (risk_probability >= 0.7) AS high_risk_count
FROM prediction_logs
UNION ALL
SELECT 'latest_50', count(*), 100 * avg(risk_probability), count(*) FILTER (risk_level = 'High')
FROM prediction_history
