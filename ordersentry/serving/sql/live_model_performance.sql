-- uses: labelled
SELECT model_version, strftime(created_at, '%Y-%m') AS log_month,
       count(*) AS prediction_count, count(problematic_order) AS resolved_count,
       count(*) FILTER (problematic_order = 1 AND prediction = 1) AS tp,
       count(*) FILTER (problematic_order = 0 AND prediction = 1) AS fp,
       count(*) FILTER (problematic_order = 1 AND prediction = 0) AS fn,
       count(*) FILTER (problematic_order = 0 AND prediction = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       coalesce(5 * tp / nullif(5 * tp + fp + 4 * fn, 0), 0) AS f2
FROM prediction_logs LEFT JOIN labelled USING (order_id)
GROUP BY 1, 2
