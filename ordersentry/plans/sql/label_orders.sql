-- uses: label_signals, customer_history
SELECT * EXCLUDE (customer_unique_id) FROM label_signals JOIN customer_history USING (order_id)
