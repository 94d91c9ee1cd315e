WITH parsed AS (
    SELECT
        line_no,
        last_updated_date,
        trim(last_updated_date, ' ') AS given,
        CASE WHEN given >= '0001' AND given
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?'
            THEN try_cast(left(given, 23) AS TIMESTAMP) END AS parsed_stamp
    FROM sales_extract
)
SELECT line_no, last_updated_date, parsed_stamp FROM parsed
