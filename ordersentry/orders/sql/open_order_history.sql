-- uses: all_histories
SELECT order_id, customer_unique_id, main_seller_id, main_product_category,
       COLUMNS('^customer_historical'), COLUMNS('^seller_historical'),
       COLUMNS('^category_historical')
FROM all_histories
WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
