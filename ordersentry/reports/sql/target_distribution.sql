-- uses: labelled
SELECT problematic_order, count(*) AS order_count,
       count(*) / (SELECT count(*) FROM labelled) AS ratio
FROM labelled
GROUP BY problematic_order
