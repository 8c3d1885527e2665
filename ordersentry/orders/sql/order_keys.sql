-- Every order's buyer and state, and the most frequent seller, seller state and category.
-- uses: typed_orders
WITH lines AS (
    SELECT * FROM order_items
    LEFT JOIN shop_products USING (product_id)
    LEFT JOIN shop_sellers USING (seller_id)
), sellers AS (
    SELECT order_id, seller_id FROM lines WHERE seller_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, seller_id) = 1
), states AS (
    SELECT order_id, seller_state FROM lines WHERE seller_state IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, seller_state) = 1
), categories AS (
    SELECT order_id, product_category_name FROM lines
    WHERE product_category_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY count(*) DESC, product_category_name) = 1
)
SELECT order_id, customer_unique_id, customer_state,
       seller_id AS main_seller_id,
       seller_state AS seller_state_mode,
       coalesce(product_category_name, 'unknown') AS main_product_category
FROM typed_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN sellers USING (order_id)
LEFT JOIN states USING (order_id)
LEFT JOIN categories USING (order_id)
