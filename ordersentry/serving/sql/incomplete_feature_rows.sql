-- uses: build_featured_orders, model_features
SELECT id AS order_id, string_agg(feature, ',' ORDER BY place) AS null_features
FROM (FROM (SELECT order_id AS id, COLUMNS(*) IS NULL FROM build_featured_orders)
      UNPIVOT (missing FOR feature IN (COLUMNS(* EXCLUDE (id)))))
JOIN model_features USING (feature)
WHERE missing
GROUP BY id
