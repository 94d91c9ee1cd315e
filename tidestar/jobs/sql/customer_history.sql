WITH versions AS (
    SELECT customerid, customername, last_updated_date AS stamp
    FROM (SELECT * FROM customer_snap2 UNION ALL BY NAME SELECT * FROM customer_feed)
    WHERE customerid IS NOT NULL AND last_updated_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, last_updated_date ORDER BY change_id DESC NULLS LAST
    ) = 1
),
renames AS (
    SELECT *
    FROM versions
    WINDOW in_time AS (PARTITION BY customerid ORDER BY stamp)
    QUALIFY row_number() OVER in_time = 1
        OR customername IS DISTINCT FROM lag(customername) OVER in_time
)
SELECT
    sha256(customerid::VARCHAR) AS customer_key,
    customerid AS customer_id,
    (row_number() OVER in_time)::INT AS version_no,
    customername AS customer_name,
    stamp AS valid_from,
    lead(stamp) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM renames
WINDOW in_time AS (PARTITION BY customerid ORDER BY stamp)
