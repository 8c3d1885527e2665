-- uses: build_featured_orders, modeling_frame
WITH cells AS (
    SELECT order_id, unnest(range(4)) AS block,
           unnest([payment_type, main_product_category, customer_state, seller_state_mode]) AS value
    FROM build_featured_orders
), vocabulary AS (
    SELECT block, value,
           (row_number() OVER (ORDER BY block, value) - 1)::INT AS place,
           row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, value) = 1 AS is_fill
    FROM cells SEMI JOIN modeling_frame USING (order_id)
    WHERE value IS NOT NULL
    GROUP BY block, value
), filled AS (
    SELECT order_id, block, coalesce(c.value, f.value) AS value
    FROM cells c LEFT JOIN (FROM vocabulary WHERE is_fill) f USING (block)
)
SELECT order_id,
       max(place) FILTER (block = 0) AS payment_type_index,
       max(place) FILTER (block = 1) AS main_product_category_index,
       max(place) FILTER (block = 2) AS customer_state_index,
       max(place) FILTER (block = 3) AS seller_state_mode_index,
       (SELECT count(*) FROM vocabulary)::INT AS vector_size
FROM filled LEFT JOIN vocabulary USING (block, value)
GROUP BY order_id
