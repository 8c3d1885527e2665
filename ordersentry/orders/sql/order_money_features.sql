-- uses: labelled, order_line_totals, order_payment_totals
SELECT order_id,
       coalesce(total_price + total_freight_value, 0) AS order_total_value,
       coalesce(total_freight_value / nullif(order_total_value, 0), 0) AS freight_ratio,
       coalesce(total_price / nullif(item_count, 0), 0) AS avg_item_price,
       coalesce(item_count > 1, false)::INT AS is_multi_item_order,
       coalesce(seller_count > 1, false)::INT AS is_multi_seller_order,
       coalesce(payment_installments_max > 1, false)::INT AS is_installment_payment
FROM labelled
LEFT JOIN order_line_totals USING (order_id)
LEFT JOIN order_payment_totals USING (order_id)
