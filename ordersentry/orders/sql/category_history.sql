-- uses: all_histories, labelled
SELECT order_id, main_product_category, COLUMNS('^category_historical')
FROM all_histories SEMI JOIN labelled USING (order_id)
