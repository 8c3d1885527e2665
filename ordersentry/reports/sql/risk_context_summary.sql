-- uses: labelled, segment_totals
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY risk_rate DESC, segment)::INT
           AS risk_rank,
       segment, total_orders, risk_rate
FROM segment_totals
WHERE total_orders >= CASE dimension WHEN 'category' THEN 50 WHEN 'seller' THEN 20 ELSE 0 END
QUALIFY risk_rank <= 5
UNION ALL
SELECT 'overall', 1, 'all', count(*), avg(problematic_order) FROM labelled
