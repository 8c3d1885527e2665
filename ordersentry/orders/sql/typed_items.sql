-- The order lines with their shipping limit parsed.
SELECT order_id, product_id, seller_id,
       CASE WHEN length(shipping_limit_date) = 19
            THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S')
       END AS shipping_limit_date,
       price, freight_value
FROM order_items
