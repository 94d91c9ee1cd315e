WITH control AS (
    SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') AS watermark
    FROM etl_batch_control
    WHERE table_name = 'SALES'
),
delta AS (
    SELECT * FROM sales_snap2 WHERE last_updated_date > (SELECT watermark FROM control)
),
merged AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM sales_snap1 ANTI JOIN delta USING (saleid)
)
SELECT
    *,
    coalesce(
        (SELECT date_trunc('second', max(last_updated_date)) FROM delta),
        (SELECT watermark FROM control)
    ) AS control_watermark
FROM merged
