-- uses: threshold_metrics, ranking_areas
SELECT * EXCLUDE (threshold_percent)
FROM threshold_metrics JOIN ranking_areas USING (model_name, dataset)
WHERE threshold_percent = 50
