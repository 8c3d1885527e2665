-- For every order, the labelled orders and problems before it with the same key.
-- uses: typed_orders, labelled, order_keys
WITH timeline AS (
    SELECT k.*, o.order_status, o.order_purchase_timestamp AS bought, l.problematic_order AS y
    FROM typed_orders o JOIN order_keys k USING (order_id) LEFT JOIN labelled l USING (order_id)
), counts AS (
    SELECT * EXCLUDE (bought, y),
           CASE WHEN customer_unique_id IS NOT NULL THEN count(nullif(y, 0)) OVER buyer END
               AS customer_historical_problematic,
           CASE WHEN customer_unique_id IS NOT NULL THEN count(y) OVER buyer END
               AS customer_historical_orders,
           CASE WHEN main_seller_id IS NOT NULL THEN count(nullif(y, 0)) OVER seller END
               AS seller_historical_problem_count,
           CASE WHEN main_seller_id IS NOT NULL THEN count(y) OVER seller END
               AS seller_historical_order_count,
           count(nullif(y, 0)) OVER category AS category_historical_problem_count,
           count(y) OVER category AS category_historical_order_count
    FROM timeline
    WINDOW buyer AS (PARTITION BY customer_unique_id ORDER BY bought NULLS LAST, order_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           seller AS (PARTITION BY main_seller_id ORDER BY bought NULLS LAST, order_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           category AS (PARTITION BY main_product_category ORDER BY bought NULLS LAST, order_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
       coalesce(customer_historical_problematic / nullif(customer_historical_orders, 0), 0)
           AS customer_historical_problem_rate,
       coalesce(seller_historical_problem_count / nullif(seller_historical_order_count, 0), 0)
           AS seller_historical_problem_rate,
       coalesce(category_historical_problem_count / nullif(category_historical_order_count, 0), 0)
           AS category_historical_problem_rate
FROM counts
