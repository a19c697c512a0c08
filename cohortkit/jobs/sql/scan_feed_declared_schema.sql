-- uses: _feed
SELECT t.order_id, t.customer_id, t.merchant_id, t.order_created_at, t.order_total_amount
FROM order_feed f
LEFT JOIN typed t ON t.file_name = f.file_name AND t.line_no = f.line_no
WHERE NOT regexp_matches(f.line, '^\s*$')
