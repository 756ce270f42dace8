SELECT count(*) AS row_count, row_count > 0 AS has_rows FROM $delivered_entries
