-- uses: _feed
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, coupon_code,
       current_date AS ingestion_date
FROM typed
WHERE customer_id IN (SELECT customer_id FROM consumers)
