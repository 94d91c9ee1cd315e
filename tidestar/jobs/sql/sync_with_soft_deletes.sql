WITH delta AS (
    SELECT *
    FROM sales_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM sales_snap1)
),
merged AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM sales_snap1 ANTI JOIN delta USING (saleid)
)
SELECT
    m.* EXCLUDE (saleschannel),
    s.saleid IS NULL AS is_deleted,
    if(is_deleted, TIMESTAMP '2025-08-01', NULL) AS deleted_at
FROM merged m LEFT JOIN sales_snap2 s USING (saleid)
