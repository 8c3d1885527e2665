SELECT order_id,
       count(product_id) AS item_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT seller_id) AS seller_count,
       coalesce(sum(price), 0) AS total_price,
       coalesce(sum(freight_value), 0) AS total_freight_value
FROM order_items
GROUP BY order_id
