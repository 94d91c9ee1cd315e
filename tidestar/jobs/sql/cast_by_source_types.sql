WITH given AS (
    SELECT line_no, nullif(trim(COLUMNS(* EXCLUDE (line_no, receiptcode, freight, notes)), ' '), '')
    FROM sales_extract
),
typed AS (
    SELECT
        line_no,
        CASE WHEN saleid SIMILAR TO '-?\d+' THEN try_cast(saleid AS BIGINT) END AS saleid,
        CASE WHEN customerid SIMILAR TO '-?\d+'
            THEN try_cast(customerid AS BIGINT) END AS customerid,
        CASE WHEN productid SIMILAR TO '-?\d+' THEN try_cast(productid AS BIGINT) END AS productid,
        CASE WHEN regionid SIMILAR TO '-?\d+' THEN try_cast(regionid AS BIGINT) END AS regionid,
        CASE WHEN saleamount SIMILAR TO '-?\d+(\.\d+)?'
            THEN try_cast(saleamount AS DECIMAL(18, 2)) END AS saleamount,
        CASE WHEN saledate SIMILAR TO '\d{4}-\d\d-\d\d' AND saledate >= '0001'
            THEN try_cast(saledate AS DATE) END AS saledate,
        CASE WHEN last_updated_date >= '0001' AND last_updated_date
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?'
            THEN try_cast(left(last_updated_date, 23) AS TIMESTAMP) END AS last_updated_date,
        CASE WHEN quantity SIMILAR TO '-?\d+' THEN try_cast(quantity AS BIGINT) END AS quantity,
        CASE WHEN discountrate SIMILAR TO '-?\d+(\.\d+)?([eE][+-]?\d+)?'
            AND isfinite(try_cast(discountrate AS DOUBLE))
            THEN try_cast(discountrate AS DOUBLE) END AS discountrate,
        CASE WHEN lower(isgift) IN ('0', '1', 'true', 'false')
            THEN lower(isgift) IN ('1', 'true') END AS isgift,
        CASE WHEN saletime SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?'
            THEN left(saletime, 8) || '.' || rpad(saletime[10:15], 6, '0') END AS saletime,
        CASE WHEN paidat >= '0001'
            AND paidat[:-8] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?'
            AND paidat[-7:] SIMILAR TO ' [+-]((0\d|1[0-3]):[0-5]\d|14:00)'
            THEN try_cast(left(paidat[:-8], 26) || paidat[-6:] AS TIMESTAMPTZ) END AS paidat,
        CASE WHEN tillmark SIMILAR TO '0x([0-9a-fA-F]{2})*' THEN unhex(tillmark[3:]) END AS tillmark
    FROM given
),
n_given AS (SELECT line_no, list_count([*COLUMNS(* EXCLUDE (line_no))]) AS n FROM given),
n_typed AS (
    SELECT line_no, list_count([*COLUMNS(* EXCLUDE (line_no))]) AS n
    FROM (SELECT line_no, COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM typed)
)
SELECT
    typed.* EXCLUDE (tillmark),
    if(length(receiptcode) <= 12, receiptcode, NULL) AS receiptcode,
    typed.tillmark,
    freight,
    notes,
    (n_given.n - n_typed.n + if(length(receiptcode) > 12, 1, 0))::INT AS invalid_values
FROM typed
JOIN sales_extract USING (line_no)
JOIN n_given USING (line_no)
JOIN n_typed USING (line_no)
