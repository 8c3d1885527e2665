-- uses: build_item_level, build_order_level
SELECT 'item_level' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       max(order_purchase_timestamp) + INTERVAL 24 HOURS AS reference_date
FROM build_item_level
UNION ALL
SELECT 'order_level', count(*), count(DISTINCT order_id),
       max(order_purchase_timestamp) + INTERVAL 24 HOURS
FROM build_order_level
