-- One row per labelled order and number column of the featured table, nulls included.
-- uses: build_featured_orders
SELECT * FROM (
    SELECT order_id AS id, problematic_order AS target,
           COLUMNS(* EXCLUDE (
               order_id, customer_id, customer_unique_id, customer_city, customer_state,
               payment_type, main_seller_id, seller_state_mode, main_product_category,
               order_purchase_timestamp, order_approved_at, order_estimated_delivery_date))::DOUBLE
    FROM build_featured_orders
) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (id, target))))
