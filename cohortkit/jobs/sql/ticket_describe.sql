-- uses: _base
SELECT order_created_month, is_target, count(avg_ticket) AS count,
       round_even(avg(avg_ticket) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(avg_ticket) * 100, 0) / 100 AS std,
       round_even(min(avg_ticket) * 100, 0) / 100 AS min,
       round_even(quantile_cont(avg_ticket, 0.25) * 100, 0) / 100 AS q25,
       round_even(quantile_cont(avg_ticket, 0.5) * 100, 0) / 100 AS q50,
       round_even(quantile_cont(avg_ticket, 0.75) * 100, 0) / 100 AS q75,
       round_even(max(avg_ticket) * 100, 0) / 100 AS max
FROM cm
WHERE customer_id IN (SELECT customer_id FROM cohort) AND avg_ticket IS NOT NULL
GROUP BY order_created_month, is_target
