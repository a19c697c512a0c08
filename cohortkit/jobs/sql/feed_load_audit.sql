-- uses: _feed
, judged AS (
    SELECT f.file_name, f.line_no, t.order_id,
           CASE WHEN regexp_full_match(f.line, '\s*') THEN 'blank'
                WHEN t.file_name IS NULL THEN 'invalid'
                WHEN t.customer_id IS NULL THEN 'no_customer'
                WHEN t.customer_id NOT IN (SELECT customer_id FROM consumers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
                ELSE 'loaded' END AS reason
    FROM order_feed f LEFT JOIN (SELECT DISTINCT file_name, line_no, order_id, customer_id FROM typed) t
         ON f.file_name = t.file_name AND f.line_no = t.line_no
),
counted AS (
    SELECT *, reason = 'loaded' AND order_id IS NOT NULL
              AND count(*) FILTER (reason = 'loaded') OVER (PARTITION BY order_id) > 1 AS repeated
    FROM judged
)
SELECT file_name, count(*) AS lines, count(*) FILTER (reason = 'blank') AS blank,
       count(*) FILTER (reason = 'invalid') AS invalid, count(*) FILTER (reason = 'no_customer') AS no_customer,
       count(*) FILTER (reason = 'unknown_customer') AS unknown_customer, count(*) FILTER (reason = 'loaded') AS loaded,
       count(*) FILTER (repeated) AS repeated, arg_max(reason, line_no) = 'invalid' AS cut_off
FROM counted GROUP BY file_name
