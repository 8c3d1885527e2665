-- uses: export_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       CASE WHEN regexp_matches(column_name, '_(date|at|timestamp)$') THEN
           count(value)
           - count(try_strptime(value, '%Y-%m-%d %H:%M:%S')) FILTER (length(value) = 19)
       END AS bad_time_count,
       CASE WHEN column_name = CASE table_name WHEN 'shop_customers' THEN 'customer_id'
                                               WHEN 'shop_products' THEN 'product_id'
                                               WHEN 'shop_sellers' THEN 'seller_id'
                                               ELSE 'order_id' END
            THEN count(value) - count(DISTINCT value) END AS repeated_key_count
FROM export_cells
WHERE table_name IN ('shop_orders', 'order_payments', 'shop_sellers')
   OR column_name IN ('order_id', 'product_id', 'seller_id', 'price', 'freight_value',
                      'customer_id', 'customer_unique_id', 'customer_city', 'customer_state',
                      'review_score', 'review_creation_date', 'product_category_name')
GROUP BY table_name, column_name
