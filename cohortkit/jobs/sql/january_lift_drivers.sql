-- uses: _trial
, counted AS (
    SELECT p.customer_id, p.is_target, t.order_total_amount AS amount,
           coalesce(list_sum(list_transform(t.items, lambda i: i.quantity)), 0) AS units
    FROM population p JOIN timed t USING (customer_id)
    WHERE month(t.ts) = 1 AND p.customer_id IN (SELECT customer_id FROM timed WHERE month(ts) = 12)
),
sums AS (
    SELECT is_target, count(DISTINCT customer_id)::DOUBLE AS c, count(*)::DOUBLE AS o, sum(units) AS u, sum(amount) AS a
    FROM counted WHERE amount IS NOT NULL AND units > 0 GROUP BY is_target
),
long AS (
    SELECT is_target, unnest(['orders_per_customer', 'units_per_order', 'amount_per_unit', 'spend_per_customer']) AS driver,
           unnest([o / c, u / o, a / u, a / c]) AS x
    FROM sums
),
wide AS (
    SELECT driver, max(x) FILTER (is_target = 'control') AS control, max(x) FILTER (is_target = 'target') AS target
    FROM long GROUP BY driver
),
ratios AS (
    SELECT *, CASE WHEN control > 0 THEN target / control END AS ratio FROM wide
)
SELECT driver, control, target, ratio,
       ln(nullif(ratio, 0)) / nullif((SELECT ln(nullif(ratio, 0)) FROM ratios WHERE driver = 'spend_per_customer'), 0) AS share
FROM ratios
