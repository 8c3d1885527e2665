-- uses: labelled, order_keys, build_item_level
WITH spread AS (
    SELECT order_id,
           count(DISTINCT seller_city) AS seller_city_nunique,
           count(DISTINCT seller_state) AS seller_state_nunique
    FROM build_item_level GROUP BY order_id
)
SELECT order_id, main_seller_id, seller_state_mode, seller_city_nunique, seller_state_nunique,
       coalesce(customer_state = seller_state_mode, false)::INT AS same_customer_seller_state
FROM labelled JOIN order_keys USING (order_id) JOIN spread USING (order_id)
