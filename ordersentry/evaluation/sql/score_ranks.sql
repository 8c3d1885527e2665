-- Each score with the share of negatives that it beats and the precision down to it, within its
-- model and data set, and within its model and fold.
SELECT *,
       (count(*) FILTER (y_true = 0) OVER (pooled ORDER BY y_proba)
        - count(*) FILTER (y_true = 0) OVER (PARTITION BY model_name, dataset, y_proba) / 2)
           / nullif(count(*) FILTER (y_true = 0) OVER pooled, 0) AS beaten,
       (count(*) FILTER (y_true = 0) OVER (folded ORDER BY y_proba)
        - count(*) FILTER (y_true = 0) OVER (PARTITION BY model_name, dataset, fold, y_proba) / 2)
           / nullif(count(*) FILTER (y_true = 0) OVER folded, 0) AS beaten_in_fold,
       avg(y_true) OVER (pooled ORDER BY y_proba DESC) AS precision_here
FROM model_scores
WINDOW pooled AS (PARTITION BY model_name, dataset),
       folded AS (PARTITION BY model_name, dataset, fold)
