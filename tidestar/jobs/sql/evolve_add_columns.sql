WITH listed AS (
    SELECT
        split_part(table_name, '_', 1) AS target,
        lower(column_name) AS name,
        max(ordinal_position) FILTER (table_name LIKE '%1') AS first_position,
        max(ordinal_position) FILTER (table_name LIKE '%2') AS second_position
    FROM column_catalog
    WHERE regexp_full_match(table_name, '(customer|product|sales)_snap[12]')
    GROUP BY ALL
),
counted AS (
    SELECT 'customer' AS table_name, *
    FROM (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT * FROM customer_snap1 UNION ALL BY NAME SELECT * FROM customer_snap2)
    )
    UNPIVOT (null_rows FOR column_name IN (*))
    UNION ALL
    SELECT 'product' AS table_name, *
    FROM (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT * FROM product_snap1 UNION ALL BY NAME SELECT * FROM product_snap2)
    )
    UNPIVOT (null_rows FOR column_name IN (*))
    UNION ALL
    SELECT 'sales' AS table_name, *
    FROM (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT * FROM sales_snap1 UNION ALL BY NAME SELECT * FROM sales_snap2)
    )
    UNPIVOT (null_rows FOR column_name IN (*))
)
SELECT
    table_name,
    column_name,
    (row_number() OVER (
        PARTITION BY table_name ORDER BY first_position NULLS LAST, second_position
    ))::INT AS column_position,
    CASE
        WHEN first_position IS NULL THEN 'added'
        WHEN second_position IS NULL THEN 'retired'
        ELSE 'kept'
    END AS status,
    null_rows
FROM listed JOIN counted ON table_name = target AND column_name = name
