-- uses: typed_reviews
SELECT order_id,
       first(r.review_score ORDER BY r.review_creation_date DESC NULLS FIRST, r.review_score DESC)
           FILTER (r.review_score IS NOT NULL) AS review_score,
       max(r.review_creation_date) AS review_creation_date,
       first(r.review_comment_message
             ORDER BY r.review_creation_date DESC NULLS FIRST, r.review_comment_message DESC)
           FILTER (r.review_comment_message IS NOT NULL) AS review_comment_message
FROM typed_reviews r
GROUP BY order_id
