-- uses: build_item_level, order_payment_totals, latest_review
SELECT * EXCLUDE (payment_count, review_creation_date)
FROM build_item_level
LEFT JOIN order_payment_totals USING (order_id)
LEFT JOIN latest_review USING (order_id)
