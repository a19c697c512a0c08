-- uses: _base
, cells AS (
    SELECT order_created_month, is_target, active, count(*) AS count
    FROM joined
    WHERE order_created_month IS NOT NULL AND is_target IS NOT NULL AND active IS NOT NULL
    GROUP BY order_created_month, is_target, active
)
SELECT order_created_month, is_target, active, count,
       CAST(sum(count) OVER (PARTITION BY order_created_month) AS BIGINT) AS total_month,
       round_even(CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY order_created_month) * 100 * 100, 0)
           / 100 AS share_pct
FROM cells
