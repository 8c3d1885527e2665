-- uses: labelled
SELECT order_status, count(*) AS order_count,
       coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false) AS is_labelled,
       CASE WHEN is_labelled THEN 100 * count(*) / (SELECT count(*) FROM labelled) END
           AS labelled_percent
FROM shop_orders
GROUP BY order_status
