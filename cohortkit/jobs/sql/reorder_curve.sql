-- uses: _trial
, own AS (
    SELECT p.customer_id, p.is_target, t.order_id, min(t.ts) AS ts
    FROM population p JOIN timed t USING (customer_id) WHERE t.ts IS NOT NULL GROUP BY ALL
),
waits AS (
    SELECT customer_id, is_target, count(*) > 1 AS back,
           CAST(floor((epoch_us(coalesce(list_sort(list(ts))[2], (SELECT max(ts) FROM own))) - epoch_us(min(ts)))
                      / 86400000000) AS BIGINT) AS wait
    FROM own GROUP BY customer_id, is_target
),
rows_of AS (
    SELECT w.is_target, w.wait AS day, count(*) AS returned,
           (SELECT count(*) FROM waits v WHERE v.is_target = w.is_target AND v.wait >= w.wait) AS at_risk
    FROM waits w WHERE back GROUP BY w.is_target, w.wait
)
SELECT is_target, day, at_risk, returned,
       1 - (SELECT product(1 - b.returned / b.at_risk) FROM rows_of b WHERE b.is_target = a.is_target AND b.day <= a.day)
           AS share_returned
FROM rows_of a
