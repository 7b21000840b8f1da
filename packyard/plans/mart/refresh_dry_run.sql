-- uses: mart_table_sizes
SELECT table_name, row_count, column_count FROM mart_table_sizes
