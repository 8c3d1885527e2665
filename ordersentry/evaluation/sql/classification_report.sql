WITH classes AS (
    SELECT model_name, class::VARCHAR AS label,
           count(*) FILTER (y_true = class) AS support,
           count(*) FILTER (predicted = class) AS predicted_count,
           count(*) FILTER (y_true = class AND predicted = class) AS correct_count,
           coalesce(correct_count / nullif(predicted_count, 0), 0) AS "precision",
           coalesce(correct_count / nullif(support, 0), 0) AS recall,
           coalesce(2 * correct_count / nullif(support + predicted_count, 0), 0) AS f1
    FROM (SELECT *, (y_proba >= 0.5)::INT AS predicted, unnest([0, 1]) AS class
          FROM model_scores WHERE dataset = 'test')
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', sum(support)::BIGINT, sum(predicted_count)::BIGINT,
       sum(correct_count)::BIGINT, avg("precision"), avg(recall), avg(f1)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(support)::BIGINT, sum(predicted_count)::BIGINT,
       sum(correct_count)::BIGINT, sum(support * "precision") / sum(support),
       sum(support * recall) / sum(support), sum(support * f1) / sum(support)
FROM classes GROUP BY model_name
