-- Shared definitions: the audience rows with a consumer side, the joined
-- orders with their UTC time and month of year, the customer-month table
-- (null arms and months included), the analysis grain and the cohort.
WITH
consumer_arms AS (
    SELECT c.customer_id, a.is_target, c.active, c.created_at AT TIME ZONE 'UTC' AS created_at
    FROM consumers c
    LEFT JOIN (SELECT customer_id, is_target FROM assignments WHERE customer_id IS NOT NULL) a
      ON c.customer_id = a.customer_id
),
joined AS (
    SELECT o.order_id, o.customer_id, o.merchant_id, o.order_created_at, o.order_total_amount,
           ca.is_target, ca.active, ca.created_at,
           try_cast(o.order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts,
           CAST(month(try_cast(o.order_created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS INTEGER)
               AS order_created_month
    FROM delivery_orders o
    JOIN consumer_arms ca ON o.customer_id = ca.customer_id
),
cmt AS (
    SELECT customer_id, is_target, order_created_month,
           CASE WHEN is_target IS NOT NULL AND order_created_month IS NOT NULL
                THEN count(*) END AS month_orders,
           CASE WHEN is_target IS NOT NULL
                THEN CAST(sum(count(ts)) OVER (PARTITION BY customer_id, is_target) AS BIGINT)
           END AS lifetime_orders,
           CASE WHEN is_target IS NOT NULL AND order_created_month IS NOT NULL
                THEN coalesce(CAST(sum(CAST(order_total_amount AS DECIMAL(38,6))) AS DOUBLE), 0.0)
           END AS month_amount,
           CASE WHEN is_target IS NOT NULL AND order_created_month IS NOT NULL
                THEN CAST(sum(CAST(order_total_amount AS DECIMAL(38,6))) AS DOUBLE)
                     / nullif(count(order_total_amount), 0)
           END AS avg_ticket
    FROM joined
    GROUP BY customer_id, is_target, order_created_month
),
cm AS (
    SELECT * FROM cmt WHERE is_target IS NOT NULL AND order_created_month IS NOT NULL
),
cohort AS (
    SELECT DISTINCT customer_id FROM cm WHERE order_created_month = 12
)
