-- uses: _base
, audience AS (
    SELECT coalesce(a.customer_id, c.customer_id) AS customer_id
    FROM (SELECT customer_id FROM assignments WHERE customer_id IS NOT NULL) a
    FULL OUTER JOIN consumers c ON a.customer_id = c.customer_id
)
SELECT (SELECT count(*) FROM consumers) AS consumers,
       (SELECT count(*) FROM assignments) AS assignments,
       (SELECT count(*) FROM audience) AS audience_rows,
       (SELECT count(*) FROM joined) AS joined_orders,
       (SELECT count(*) FROM joined WHERE is_target IS NULL) AS unassigned_orders,
       (SELECT count(*) FROM cm) AS customer_months,
       (SELECT count(DISTINCT customer_id) FROM cm) AS customers,
       (SELECT count(DISTINCT customer_id) FROM cm WHERE avg_ticket = 0) AS zero_ticket_customers
