WITH stored AS (
    SELECT * FROM sales_snap1
    UNION ALL
    SELECT * EXCLUDE (saleschannel) FROM sales_snap2 ANTI JOIN sales_snap1 USING (saleid)
)
SELECT 'full' AS scan, * FROM stored
UNION ALL
SELECT 'delta', *
FROM stored
WHERE last_updated_date
    > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM sales_snap1)
