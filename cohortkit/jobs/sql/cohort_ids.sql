-- uses: _base
SELECT DISTINCT customer_id FROM joined WHERE order_created_month = 12
