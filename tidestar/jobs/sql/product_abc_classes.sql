WITH earned AS (
    SELECT productid AS product_id, coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue
    FROM product_snap2 LEFT JOIN sales_snap2 USING (productid)
    GROUP BY ALL
)
SELECT
    product_id,
    revenue,
    row_number() OVER best_first AS product_rank,
    (sum(revenue) OVER best_first)::DECIMAL(28, 2) AS cumulative_revenue,
    CASE
        WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
        WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earned
WHERE revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, product_id)
UNION ALL
SELECT product_id, revenue, NULL, NULL, 'none' FROM earned WHERE revenue <= 0
