-- uses: build_featured_orders
SELECT order_id, problematic_order,
       * EXCLUDE (order_id, problematic_order, customer_id, customer_unique_id, main_seller_id,
                  customer_city, purchase_month, order_purchase_timestamp, order_approved_at,
                  order_estimated_delivery_date)
FROM build_featured_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01'
  AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
