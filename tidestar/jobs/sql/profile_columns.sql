WITH cells AS (
    SELECT 'customer' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_snap2)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'product' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_snap2)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'region' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM region_snap)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'sales' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_snap2)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
described AS (
    SELECT split_part(table_name, '_', 1) AS table_name, column_name, data_type
    FROM information_schema.columns c
    WHERE c.table_name IN ('customer_snap2', 'product_snap2', 'region_snap', 'sales_snap2')
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n_rows), 0)::BIGINT AS row_count,
    coalesce(max(n_rows) FILTER (value IS NULL), 0) AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n_rows) FILTER (value IS NOT NULL), 0) AS top_count,
    if(data_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length,
    if(data_type = 'VARCHAR', coalesce(max(n_rows) FILTER (value = ''), 0), NULL) AS empty_count
FROM described
LEFT JOIN (SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
