-- Shared definitions: feed lines that are exactly one JSON object, with every
-- order field kept only when its JSON value has the field's type.
WITH
objects AS (
    SELECT file_name, line_no, line
    FROM order_feed
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
typed AS (
    SELECT file_name, line_no,
        CASE WHEN json_type(line, '$.order_id') = 'VARCHAR' THEN json_extract_string(line, '$.order_id') END AS order_id,
        CASE WHEN json_type(line, '$.customer_id') = 'VARCHAR' THEN json_extract_string(line, '$.customer_id') END AS customer_id,
        CASE WHEN json_type(line, '$.merchant_id') = 'VARCHAR' THEN json_extract_string(line, '$.merchant_id') END AS merchant_id,
        CASE WHEN json_type(line, '$.order_created_at') = 'VARCHAR' THEN json_extract_string(line, '$.order_created_at') END AS order_created_at,
        CASE WHEN json_type(line, '$.order_total_amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.order_total_amount') AS DOUBLE) END AS order_total_amount,
        CASE WHEN json_type(line, '$.order_scheduled') = 'BOOLEAN' THEN CAST(json_extract_string(line, '$.order_scheduled') AS BOOLEAN) END AS order_scheduled,
        CASE WHEN json_type(line, '$.order_scheduled_date') = 'VARCHAR' THEN json_extract_string(line, '$.order_scheduled_date') END AS order_scheduled_date,
        CASE WHEN json_type(line, '$.origin_platform') = 'VARCHAR' THEN json_extract_string(line, '$.origin_platform') END AS origin_platform,
        CASE WHEN json_type(line, '$.cpf') = 'VARCHAR' THEN json_extract_string(line, '$.cpf') END AS cpf,
        CASE WHEN json_type(line, '$.customer_name') = 'VARCHAR' THEN json_extract_string(line, '$.customer_name') END AS customer_name,
        CASE WHEN json_type(line, '$.delivery_address_city') = 'VARCHAR' THEN json_extract_string(line, '$.delivery_address_city') END AS delivery_address_city,
        CASE WHEN json_type(line, '$.delivery_address_country') = 'VARCHAR' THEN json_extract_string(line, '$.delivery_address_country') END AS delivery_address_country,
        CASE WHEN json_type(line, '$.delivery_address_district') = 'VARCHAR' THEN json_extract_string(line, '$.delivery_address_district') END AS delivery_address_district,
        CASE WHEN json_type(line, '$.delivery_address_external_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.delivery_address_external_id') AS BIGINT) END AS delivery_address_external_id,
        CASE WHEN json_type(line, '$.delivery_address_latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.delivery_address_latitude') AS DOUBLE) END AS delivery_address_latitude,
        CASE WHEN json_type(line, '$.delivery_address_longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.delivery_address_longitude') AS DOUBLE) END AS delivery_address_longitude,
        CASE WHEN json_type(line, '$.delivery_address_state') = 'VARCHAR' THEN json_extract_string(line, '$.delivery_address_state') END AS delivery_address_state,
        CASE WHEN json_type(line, '$.delivery_address_zip_code') = 'VARCHAR' THEN json_extract_string(line, '$.delivery_address_zip_code') END AS delivery_address_zip_code,
        CASE WHEN json_type(line, '$.items') = 'VARCHAR' THEN json_extract_string(line, '$.items') END AS items,
        CASE WHEN json_type(line, '$.merchant_latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.merchant_latitude') AS DOUBLE) END AS merchant_latitude,
        CASE WHEN json_type(line, '$.merchant_longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.merchant_longitude') AS DOUBLE) END AS merchant_longitude,
        CASE WHEN json_type(line, '$.merchant_timezone') = 'VARCHAR' THEN json_extract_string(line, '$.merchant_timezone') END AS merchant_timezone,
        CASE WHEN json_type(line, '$.coupon_code') = 'VARCHAR' THEN json_extract_string(line, '$.coupon_code') END AS coupon_code
    FROM objects
),
bad_files AS (
    SELECT DISTINCT file_name FROM order_feed
    WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
)
