-- The orders with their times parsed; unreadable times are null.
SELECT order_id, customer_id, order_status,
       CASE WHEN length(order_purchase_timestamp) = 19
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
       END AS order_purchase_timestamp,
       CASE WHEN length(order_approved_at) = 19
            THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S')
       END AS order_approved_at,
       CASE WHEN length(order_delivered_carrier_date) = 19
            THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')
       END AS order_delivered_carrier_date,
       CASE WHEN length(order_delivered_customer_date) = 19
            THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')
       END AS order_delivered_customer_date,
       CASE WHEN length(order_estimated_delivery_date) = 19
            THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S')
       END AS order_estimated_delivery_date
FROM shop_orders
