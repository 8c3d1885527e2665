-- uses: labelled, order_keys, build_item_level
SELECT order_id, main_product_category,
       count(DISTINCT product_category_name) AS category_count,
       (main_product_category = 'unknown')::INT AS is_unknown_category
FROM labelled JOIN order_keys USING (order_id) JOIN build_item_level USING (order_id)
GROUP BY order_id, main_product_category
