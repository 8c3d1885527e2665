-- uses: typed_orders, order_line_totals, order_payment_totals, latest_review
SELECT *
FROM typed_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN order_line_totals USING (order_id)
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN latest_review USING (order_id)
