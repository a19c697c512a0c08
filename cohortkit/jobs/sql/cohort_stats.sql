-- uses: _base
SELECT order_created_month, is_target,
       round_even(CAST(sum(CAST(month_amount AS DECIMAL(38,6))) AS DOUBLE) / count(month_amount) * 100, 0) / 100 AS mean,
       round_even(quantile_cont(month_amount, 0.5) * 100, 0) / 100 AS median,
       round_even(min(month_amount) * 100, 0) / 100 AS min,
       round_even(max(month_amount) * 100, 0) / 100 AS max,
       round_even(stddev_samp(month_amount) * 100, 0) / 100 AS stddev
FROM cm
WHERE TRUE AND customer_id IN (SELECT customer_id FROM cohort)
GROUP BY order_created_month, is_target
