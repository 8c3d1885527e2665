-- Every value of the seven exports as text, nulls included.
SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_reviews' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shop_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shop_products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shop_sellers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
