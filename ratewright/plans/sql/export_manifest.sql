SELECT table_name, row_count, years FROM export_marts
