-- uses: _base
, cells AS (
    SELECT is_target, merchant_id, count(*) AS orders,
           coalesce(sum(CAST(order_total_amount AS DECIMAL(38,6))), 0) AS spend_dec
    FROM joined
    WHERE is_target IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY is_target, merchant_id
)
SELECT is_target, merchant_id, orders, CAST(spend_dec AS DOUBLE) AS spend,
       CAST(orders AS DOUBLE) / nullif(CAST(sum(orders) OVER (PARTITION BY is_target) AS DOUBLE), 0)
           AS order_share,
       CAST(spend_dec AS DOUBLE)
           / nullif(CAST(sum(spend_dec) OVER (PARTITION BY is_target) AS DOUBLE), 0) AS spend_share
FROM cells
