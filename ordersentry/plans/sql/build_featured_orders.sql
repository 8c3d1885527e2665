-- uses: build_order_level, label_signals, customer_history, seller_history, category_history
-- uses: order_time_features, order_money_features, order_logistics_features, order_risk_flags
-- uses: order_location_features, order_category_features, order_physical_features
-- uses: order_payment_flags
SELECT o.* EXCLUDE (order_status, order_delivered_carrier_date, order_delivered_customer_date,
                    review_score, review_creation_date, review_comment_message),
       problematic_order,
       customer_history.* EXCLUDE (order_id, customer_unique_id),
       order_time_features.* EXCLUDE (order_id),
       order_money_features.* EXCLUDE (order_id),
       estimated_delivery_days, approval_delay_hours,
       order_location_features.* EXCLUDE (order_id),
       order_category_features.* EXCLUDE (order_id),
       order_physical_features.* EXCLUDE (order_id),
       seller_history.* EXCLUDE (order_id, main_seller_id),
       category_history.* EXCLUDE (order_id, main_product_category),
       order_risk_flags.* EXCLUDE (order_id),
       order_payment_flags.* EXCLUDE (order_id),
       shipping_limit_days, is_urgent_shipping
FROM build_order_level o
JOIN label_signals USING (order_id)
JOIN customer_history USING (order_id)
JOIN order_time_features USING (order_id)
JOIN order_money_features USING (order_id)
JOIN order_logistics_features USING (order_id)
JOIN order_location_features USING (order_id)
JOIN order_category_features USING (order_id)
JOIN order_physical_features USING (order_id)
JOIN seller_history USING (order_id)
JOIN category_history USING (order_id)
JOIN order_risk_flags USING (order_id)
JOIN order_payment_flags USING (order_id)
