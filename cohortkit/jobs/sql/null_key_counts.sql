SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM assignments
UNION ALL
SELECT 'is_target', count(*) FILTER (WHERE is_target IS NULL) FROM assignments
