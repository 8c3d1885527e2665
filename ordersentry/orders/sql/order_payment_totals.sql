SELECT order_id,
       coalesce(string_agg(DISTINCT p.payment_type, ',' ORDER BY p.payment_type), '')
           AS payment_type,
       max(payment_installments) AS payment_installments_max,
       count(p.payment_type) AS payment_count,
       coalesce(sum(payment_value), 0) AS total_payment_value
FROM order_payments p
GROUP BY order_id
