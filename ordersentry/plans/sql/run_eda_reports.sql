-- The size of every exploration report.
-- uses: variable_types, missing_values, outlier_summary
-- uses: leakage_column_report, class_balance, label_signal_counts
-- uses: monthly_problem_rate, category_risk, payment_type_risk
-- uses: customer_state_risk, seller_risk, delay_bucket_risk
-- uses: correlation_matrix, numeric_features_by_target, feature_level_insights
-- uses: rare_categories, feature_histograms
SELECT 'variable_types' AS report, count(*) AS row_count FROM variable_types
UNION ALL SELECT 'missing_values', count(*) FROM missing_values
UNION ALL SELECT 'outlier_summary', count(*) FROM outlier_summary
UNION ALL SELECT 'leakage_column_report', count(*) FROM leakage_column_report
UNION ALL SELECT 'class_balance', count(*) FROM class_balance
UNION ALL SELECT 'label_signal_counts', count(*) FROM label_signal_counts
UNION ALL SELECT 'monthly_problem_rate', count(*) FROM monthly_problem_rate
UNION ALL SELECT 'category_risk', count(*) FROM category_risk
UNION ALL SELECT 'payment_type_risk', count(*) FROM payment_type_risk
UNION ALL SELECT 'customer_state_risk', count(*) FROM customer_state_risk
UNION ALL SELECT 'seller_risk', count(*) FROM seller_risk
UNION ALL SELECT 'delay_bucket_risk', count(*) FROM delay_bucket_risk
UNION ALL SELECT 'correlation_matrix', count(*) FROM correlation_matrix
UNION ALL SELECT 'numeric_features_by_target', count(*) FROM numeric_features_by_target
UNION ALL SELECT 'feature_level_insights', count(*) FROM feature_level_insights
UNION ALL SELECT 'rare_categories', count(*) FROM rare_categories
UNION ALL SELECT 'feature_histograms', count(*) FROM feature_histograms
