-- uses: missing_values, outlier_summary
SELECT 'missing' AS issue, missing_rank AS issue_rank, variable, missing_ratio AS ratio
FROM missing_values WHERE table_name = 'featured' AND missing_rank <= 20
UNION ALL
SELECT 'outlier', outlier_rank, variable, outlier_ratio
FROM outlier_summary WHERE outlier_rank <= 20
