SELECT DISTINCT * FROM $filter_null_key
