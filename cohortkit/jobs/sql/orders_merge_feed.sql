-- uses: _feed
, every AS (
    SELECT order_id, 'landed' AS source, '' AS file_name, 0 AS line_no, customer_id, merchant_id, order_created_at,
           order_total_amount
    FROM delivery_orders
    UNION ALL
    SELECT order_id, 'feed', file_name, line_no, customer_id, merchant_id, order_created_at, order_total_amount
    FROM typed WHERE order_id IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS records,
           row_number() OVER (PARTITION BY order_id ORDER BY source = 'feed' DESC, file_name DESC, line_no DESC,
                              customer_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                              order_created_at DESC NULLS LAST, order_total_amount DESC NULLS LAST) AS place
    FROM every
)
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, source, records
FROM ranked WHERE place = 1
