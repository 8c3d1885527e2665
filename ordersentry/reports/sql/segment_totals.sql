-- Labelled orders and problems per non-null category, customer state and seller.
-- uses: labelled, order_keys
SELECT dimension, segment, count(*) AS total_orders, sum(problematic_order) AS problems,
       problems / total_orders AS risk_rate
FROM (SELECT problematic_order, main_product_category AS category, customer_state AS state,
             main_seller_id AS seller
      FROM labelled JOIN order_keys USING (order_id))
UNPIVOT (segment FOR dimension IN (category, state, seller))
GROUP BY dimension, segment
