-- One row per labelled order and text column of the featured table, nulls included.
-- uses: build_featured_orders
SELECT * FROM (
    SELECT problematic_order AS target, order_id, customer_id, customer_unique_id, customer_city,
           customer_state, payment_type, main_seller_id, seller_state_mode, main_product_category
    FROM build_featured_orders
) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (target))))
