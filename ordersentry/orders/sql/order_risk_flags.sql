-- uses: all_histories, order_money_features, order_logistics_features
WITH known AS (
    SELECT * FROM order_money_features
    JOIN order_logistics_features USING (order_id)
    JOIN all_histories USING (order_id)
), risky AS (
    SELECT *,
           seller_historical_problem_rate + 1e-15
               >= quantile_cont(seller_historical_problem_rate, 0.75) OVER () AS by_seller,
           category_historical_problem_rate + 1e-15
               >= quantile_cont(category_historical_problem_rate, 0.75) OVER () AS by_category
    FROM known
)
SELECT order_id,
       nullif(count(main_seller_id) OVER (PARTITION BY main_seller_id), 0)
           AS seller_total_order_count,
       coalesce(customer_historical_orders = 0, false)::INT AS is_first_order,
       by_seller::INT AS is_high_risk_seller,
       by_category::INT AS is_high_risk_category,
       coalesce(seller_historical_order_count <= 5, false)::INT AS is_new_seller,
       (is_multi_item_order = 1 AND round(freight_ratio, 9) > 0.3)::INT AS heavy_multiitem_order,
       coalesce(estimated_delivery_days > 20 AND by_seller, false)::INT AS risky_long_delivery
FROM risky
