-- uses: labelled
SELECT order_id,
       year(order_purchase_timestamp)::INT AS purchase_year,
       month(order_purchase_timestamp)::INT AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
       hour(order_purchase_timestamp)::INT AS purchase_hour,
       coalesce(purchase_dayofweek IN (5, 6), false)::INT AS is_weekend,
       coalesce(purchase_hour BETWEEN 0 AND 6, false)::INT AS is_night_order
FROM labelled
