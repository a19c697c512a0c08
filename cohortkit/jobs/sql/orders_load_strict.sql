-- uses: _feed
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, coupon_code,
       current_date AS ingestion_date
FROM typed
WHERE file_name NOT IN (
        SELECT file_name FROM order_feed
        WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false))
  AND customer_id IN (SELECT customer_id FROM consumers)
