-- uses: score_ranks
WITH folds AS (
    SELECT model_name,
           coalesce(avg(y_true) FILTER (y_proba >= 0.5), 0) AS p,
           coalesce(avg((y_proba >= 0.5)::INT) FILTER (y_true = 1), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
           avg(beaten_in_fold) FILTER (y_true = 1) AS auc
    FROM score_ranks
    WHERE dataset = 'cv' AND fold IS NOT NULL
    GROUP BY model_name, fold
)
SELECT model_name, count(*)::INT AS fold_count,
       avg(p) AS cv_precision_mean, stddev_pop(p) AS cv_precision_std,
       avg(r) AS cv_recall_mean, stddev_pop(r) AS cv_recall_std,
       avg(f1) AS cv_f1_mean, stddev_pop(f1) AS cv_f1_std,
       avg(auc) AS cv_roc_auc_mean, stddev_pop(auc) AS cv_roc_auc_std
FROM folds
GROUP BY model_name
