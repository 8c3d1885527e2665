-- uses: category_risk, customer_state_risk
SELECT 'category' AS dimension, risk_rank, main_product_category AS segment,
       order_count AS total_orders, problematic_rate AS risk_rate
FROM category_risk WHERE risk_rank <= 15
UNION ALL
SELECT 'state', risk_rank, customer_state, order_count, problematic_rate
FROM customer_state_risk WHERE risk_rank <= 15
