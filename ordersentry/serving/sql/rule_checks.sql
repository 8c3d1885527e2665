-- Whether each labelled order triggers each operational rule.
-- uses: build_featured_orders
SELECT order_id, problematic_order,
       unnest(range(6)) AS place,
       unnest(['high_freight_ratio', 'long_delivery', 'seller_history', 'category_history',
               'multi_seller', 'many_payments']) AS rule,
       unnest([round(freight_ratio, 9) >= 0.35, estimated_delivery_days >= 10,
               seller_historical_problem_rate >= 0.1, category_historical_problem_rate >= 0.1,
               seller_count > 1, payment_count > 3]) AS fired
FROM build_featured_orders
