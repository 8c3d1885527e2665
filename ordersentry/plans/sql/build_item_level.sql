-- uses: typed_orders, typed_items
SELECT *
FROM typed_orders
LEFT JOIN typed_items USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_sellers USING (seller_id)
