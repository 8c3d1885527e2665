-- uses: labelled
SELECT month(order_purchase_timestamp)::INT AS purchase_month, count(*) AS total_orders,
       floor(10000 * sum(problematic_order) / count(*) + 0.5) / 100 AS risk_percentage
FROM labelled
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1
