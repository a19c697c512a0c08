-- uses: _feed
, last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) AS place
                   FROM typed WHERE order_id IS NOT NULL)
    WHERE place = 1
),
population AS (
    SELECT customer_id, min(is_target) AS is_target
    FROM assignments
    WHERE is_target IS NOT NULL AND customer_id IN (SELECT customer_id FROM consumers)
    GROUP BY customer_id
    HAVING count(DISTINCT is_target) = 1 AND min(is_target) IN ('control', 'target')
)
SELECT CAST(try_cast(order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, is_target,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, coalesce(sum(order_total_amount), 0) AS spend
FROM last JOIN population USING (customer_id)
WHERE try_cast(order_created_at AS TIMESTAMPTZ) IS NOT NULL
GROUP BY 1, 2
