-- uses: label_signals
SELECT risk_score, count(*) AS order_count FROM label_signals GROUP BY risk_score
