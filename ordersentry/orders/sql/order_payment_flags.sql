-- uses: labelled
SELECT l.order_id,
       CASE WHEN count(p.order_id) = 0 THEN 1 ELSE count(DISTINCT payment_type) END
           AS payment_type_count,
       coalesce(bool_or(payment_type = 'voucher'), false)::INT AS has_voucher,
       coalesce(bool_or(payment_type = 'boleto'), false)::INT AS has_boleto
FROM labelled l LEFT JOIN order_payments p ON l.order_id = p.order_id
GROUP BY l.order_id
