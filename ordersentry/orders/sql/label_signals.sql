-- The labelled orders with their five signals and the risk score.
-- uses: labelled, latest_review
SELECT order_id, order_status, delivery_delay_days, is_undelivered,
       (coalesce(review_score, 3) <= 2)::INT AS label_low_review,
       (coalesce(review_score, 3) <= 1)::INT AS label_very_low_review,
       (is_undelivered = 0 AND delivery_delay_days > 7)::INT AS label_delivery_delay,
       (is_undelivered = 0 AND delivery_delay_days > 15)::INT AS label_severe_delivery_delay,
       problematic_order AS label_problematic_status,
       label_low_review + label_very_low_review + 2 * label_delivery_delay
           + label_severe_delivery_delay + 4 * label_problematic_status AS risk_score,
       problematic_order
FROM labelled LEFT JOIN latest_review USING (order_id)
