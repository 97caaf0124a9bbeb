-- Each review column with its SQL type name and the table's row count.
SELECT column_name AS "column",
       CASE WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'DOUBLE' THEN 'double'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            ELSE lower(data_type) END AS type,
       (SELECT count(*) FROM reviews) AS n_rows
FROM information_schema.columns WHERE table_name = 'reviews'
