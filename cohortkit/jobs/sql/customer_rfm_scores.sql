-- uses: _trial
, own AS (
    SELECT customer_id, max(ts) AS last, count(*) AS orders,
           coalesce(round(sum(CAST(order_total_amount AS DECIMAL(38,6))), 2)::DOUBLE, 0) AS spend
    FROM timed WHERE ts IS NOT NULL AND customer_id IN (SELECT customer_id FROM consumers) GROUP BY customer_id
),
known AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT max(last) FROM own)) - epoch_us(last)) / 86400000000) AS BIGINT) AS recency_days,
           orders, spend
    FROM own
)
SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INT) AS recency_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / count(*) OVER ()) AS INT) AS frequency_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY spend) - 1) / count(*) OVER ()) AS INT) AS spend_score
FROM known
