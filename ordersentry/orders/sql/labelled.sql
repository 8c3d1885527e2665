-- The orders with a known outcome, their target and their delay.
-- uses: typed_orders
SELECT *,
       (order_status <> 'delivered')::INT AS problematic_order,
       coalesce(floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date))
                      / 86400), 999)::INT AS delivery_delay_days,
       (order_delivered_customer_date IS NULL)::INT AS is_undelivered
FROM typed_orders
WHERE order_status IN ('delivered', 'canceled', 'unavailable')
