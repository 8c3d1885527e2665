-- uses: labelled, order_money_features
WITH ratios AS (
    SELECT round(freight_ratio, 9) AS ratio, problematic_order
    FROM labelled JOIN order_money_features USING (order_id)
), cut AS (
    SELECT quantile_cont(ratio, 0.75) FROM ratios
), sides AS (
    SELECT ratio > (FROM cut) AS high, count(*) AS n, sum(problematic_order) AS problems
    FROM ratios GROUP BY 1
)
SELECT segment, (FROM cut) AS ratio_limit, coalesce(n, 0) AS total_orders,
       floor(10000 * problems / n + 0.5) / 100 AS risk_percentage
FROM (VALUES ('High freight ratio orders', true), ('Other orders', false)) s(segment, high)
LEFT JOIN sides USING (high)
