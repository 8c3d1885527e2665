-- The reviews with their times parsed.
SELECT order_id, review_score, review_comment_title, review_comment_message,
       CASE WHEN length(review_creation_date) = 19
            THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
       END AS review_creation_date,
       CASE WHEN length(review_answer_timestamp) = 19
            THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')
       END AS review_answer_timestamp
FROM order_reviews
