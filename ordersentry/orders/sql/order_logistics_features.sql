-- uses: labelled, typed_items
WITH limits AS (
    SELECT order_id, min(shipping_limit_date) AS earliest FROM typed_items GROUP BY order_id
), spans AS (
    SELECT order_id,
           epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp) AS to_estimate,
           epoch(order_approved_at) - epoch(order_purchase_timestamp) AS to_approval,
           epoch(earliest) - epoch(order_purchase_timestamp) AS to_limit
    FROM labelled LEFT JOIN limits USING (order_id)
)
SELECT order_id,
       floor(to_estimate / 86400)::INT AS estimated_delivery_days,
       coalesce(to_approval / 3600, (SELECT median(to_approval / 3600) FROM spans))
           AS approval_delay_hours,
       floor(to_limit / 86400)::INT AS shipping_limit_days,
       coalesce(shipping_limit_days <= 3, false)::INT AS is_urgent_shipping
FROM spans
