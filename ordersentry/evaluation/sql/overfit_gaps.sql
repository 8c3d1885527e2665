-- uses: best_threshold, threshold_metrics, ranking_areas
WITH tuned AS (
    SELECT * FROM threshold_metrics
    SEMI JOIN (FROM best_threshold WHERE objective = 'f2') USING (model_name, threshold_percent)
    JOIN ranking_areas USING (model_name, dataset)
)
SELECT model_name, threshold_percent,
       a.accuracy - b.accuracy AS accuracy_gap, a.precision - b.precision AS precision_gap,
       a.recall - b.recall AS recall_gap, a.f1 - b.f1 AS f1_gap, a.f2 - b.f2 AS f2_gap,
       a.roc_auc - b.roc_auc AS roc_auc_gap, a.pr_auc - b.pr_auc AS pr_auc_gap,
       round(f2_gap, 9) > 0.2 AS is_overfit
FROM tuned a JOIN tuned b USING (model_name, threshold_percent)
WHERE a.dataset = 'train' AND b.dataset = 'test'
