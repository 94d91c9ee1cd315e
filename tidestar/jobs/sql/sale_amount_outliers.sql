WITH priced AS (
    SELECT saleid AS sale_id, productid AS product_id, saleamount AS sale_amount
    FROM sales_snap2
    WHERE productid IS NOT NULL AND saleamount > 0
),
quartiles AS (
    SELECT
        product_id,
        list(sale_amount ORDER BY sale_amount)[ceil(count(*) / 4)::BIGINT] AS lower_quartile,
        list(sale_amount ORDER BY sale_amount)[ceil(3 * count(*) / 4)::BIGINT] AS upper_quartile
    FROM priced
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT *
FROM priced JOIN quartiles USING (product_id)
WHERE greatest(sale_amount - upper_quartile, lower_quartile - sale_amount)
    > 3 * (upper_quartile - lower_quartile)::DECIMAL(28, 2)
