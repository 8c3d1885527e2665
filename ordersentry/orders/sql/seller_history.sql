-- uses: all_histories, labelled
SELECT order_id, main_seller_id, COLUMNS('^seller_historical')
FROM all_histories SEMI JOIN labelled USING (order_id)
