WITH RECURSIVE names AS (
    SELECT DISTINCT
        customerid AS id,
        lower(trim(regexp_replace(customername, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ')) AS name
    FROM (
        SELECT customerid, customername FROM customer_snap1
        UNION ALL
        SELECT customerid, customername FROM customer_snap2
        UNION ALL
        SELECT customerid, customername FROM customer_feed
    )
    WHERE customerid IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id, b.id AS other
    FROM names a JOIN names b USING (name)
    WHERE name NOT IN ('', 'unknown', 'n/a', 'null')
),
reached AS (
    SELECT id, id AS origin FROM names
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT
    id AS customer_id,
    min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id
