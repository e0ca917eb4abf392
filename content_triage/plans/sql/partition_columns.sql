-- The stored article table is partitioned by one column.
SELECT 'date_key' AS col_name
