-- uses: all_histories, labelled
SELECT order_id, customer_unique_id, COLUMNS('^customer_historical')
FROM all_histories SEMI JOIN labelled USING (order_id)
