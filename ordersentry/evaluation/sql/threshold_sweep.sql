-- uses: threshold_metrics
SELECT * EXCLUDE (dataset) FROM threshold_metrics WHERE dataset = 'test'
