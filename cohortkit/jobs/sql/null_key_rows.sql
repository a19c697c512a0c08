SELECT customer_id, is_target FROM assignments WHERE customer_id IS NULL OR is_target IS NULL
