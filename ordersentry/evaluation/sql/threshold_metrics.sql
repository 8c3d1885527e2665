-- Counts and metrics per model, data set and threshold, by trying every threshold on every score.
SELECT model_name, dataset, threshold_percent,
       count(*) FILTER (y_true = 1 AND y_proba >= threshold_percent / 100) AS tp,
       count(*) FILTER (y_true = 0 AND y_proba >= threshold_percent / 100) AS fp,
       count(*) FILTER (y_true = 1) - tp AS fn,
       count(*) FILTER (y_true = 0) - fp AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(5 * tp / nullif(5 * tp + fp + 4 * fn, 0), 0) AS f2
FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_percent FROM model_scores)
GROUP BY model_name, dataset, threshold_percent
