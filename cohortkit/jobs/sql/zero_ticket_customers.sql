-- uses: _base
SELECT DISTINCT customer_id FROM cm WHERE avg_ticket = 0
