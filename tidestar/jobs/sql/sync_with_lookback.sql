WITH stored AS (
    SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') AS watermark FROM sales_snap1
),
delta AS (
    SELECT * EXCLUDE (saleschannel)
    FROM sales_snap2
    WHERE last_updated_date > (SELECT watermark - INTERVAL 72 HOUR FROM stored)
)
SELECT
    *,
    last_updated_date <= (SELECT watermark FROM stored)
        AND saleid IN (SELECT saleid FROM (SELECT * FROM delta EXCEPT SELECT * FROM sales_snap1))
        AS recovered
FROM delta
UNION ALL
SELECT *, false FROM sales_snap1 ANTI JOIN delta USING (saleid)
