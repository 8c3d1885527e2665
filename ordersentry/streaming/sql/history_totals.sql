-- uses: labelled, order_keys
SELECT dimension, segment,
       count(*) AS order_count, sum(problematic_order)::BIGINT AS problematic_count,
       problematic_count / order_count AS problematic_rate
FROM (SELECT problematic_order, customer_unique_id AS customer, main_seller_id AS seller,
             main_product_category AS category
      FROM labelled JOIN order_keys USING (order_id))
UNPIVOT (segment FOR dimension IN (customer, seller, category))
GROUP BY dimension, segment
