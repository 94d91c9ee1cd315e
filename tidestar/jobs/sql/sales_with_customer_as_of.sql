WITH versions AS (
    SELECT customerid, customername, last_updated_date AS stamp
    FROM (SELECT * FROM customer_snap2 UNION ALL BY NAME SELECT * FROM customer_feed)
    WHERE customerid IS NOT NULL AND last_updated_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, last_updated_date ORDER BY change_id DESC NULLS LAST
    ) = 1
)
SELECT
    s.change_id, s.saleid, s.customerid, s.last_updated_date,
    v.customername AS customer_name,
    v.stamp AS customer_stamp
FROM sales_feed s
LEFT JOIN versions v ON v.customerid = s.customerid AND v.stamp <= s.last_updated_date
QUALIFY row_number() OVER (PARTITION BY s.change_id ORDER BY v.stamp DESC) = 1
