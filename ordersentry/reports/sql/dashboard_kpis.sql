-- uses: labelled, order_money_features, order_logistics_features
SELECT count(*) AS total_orders,
       count(*) FILTER (problematic_order = 1) AS problematic_orders,
       avg(problematic_order) AS risky_order_rate,
       avg(freight_ratio) AS avg_freight_ratio,
       avg(estimated_delivery_days) AS avg_estimated_delivery_days,
       (SELECT customer_state FROM labelled JOIN shop_customers USING (customer_id)
        WHERE customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
        ORDER BY sum(problematic_order) / count(*) DESC, customer_state LIMIT 1) AS top_risky_state
FROM labelled
JOIN order_money_features USING (order_id)
JOIN order_logistics_features USING (order_id)
