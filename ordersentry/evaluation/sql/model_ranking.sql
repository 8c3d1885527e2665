-- uses: best_threshold, ranking_areas
SELECT model_name, threshold_percent, recall, f1, pr_auc,
       0.5 * recall + 0.35 * f1 + 0.15 * pr_auc AS business_score,
       recall >= 0.7 AND f1 >= 0.6 AS meets_target,
       row_number() OVER (
           ORDER BY meets_target DESC, round(business_score, 9) DESC, model_name)::INT AS model_rank
FROM best_threshold JOIN ranking_areas USING (model_name)
WHERE objective = 'f2' AND dataset = 'test'
