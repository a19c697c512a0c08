-- uses: _base
, ordered AS (
    SELECT j.*,
           lag(ts) OVER (PARTITION BY customer_id
                         ORDER BY ts ASC NULLS LAST, order_id ASC NULLS LAST,
                                  is_target ASC NULLS LAST, order_total_amount ASC NULLS LAST,
                                  merchant_id ASC NULLS LAST, active ASC NULLS LAST,
                                  created_at ASC NULLS LAST)
               AS prev_order_time
    FROM joined j
)
SELECT o.customer_id, o.is_target, o.active, o.created_at, o.merchant_id,
       o.ts AS order_created_at, o.order_total_amount, o.order_created_month,
       o.customer_id || '||' || strftime(o.ts, '%Y-%m-%d %H:%M:%S') AS order_key,
       m.month_amount, m.avg_ticket, m.month_orders, m.lifetime_orders, o.prev_order_time,
       CAST(floor((epoch_us(o.ts) - epoch_us(o.prev_order_time)) / 86400000000.0) AS BIGINT)
           AS diff_days
FROM ordered o
LEFT JOIN cmt m
  ON m.customer_id = o.customer_id
 AND m.is_target IS NOT DISTINCT FROM o.is_target
 AND m.order_created_month IS NOT DISTINCT FROM o.order_created_month
