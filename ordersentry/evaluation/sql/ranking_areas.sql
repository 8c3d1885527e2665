-- ROC-AUC and average precision per model and data set.
-- uses: score_ranks
SELECT model_name, dataset,
       avg(beaten) FILTER (y_true = 1) AS roc_auc,
       coalesce(avg(precision_here) FILTER (y_true = 1), 0) AS pr_auc
FROM score_ranks
GROUP BY model_name, dataset
