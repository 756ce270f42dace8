-- The load table's rows that have a match id, numbered from the newest on.
WITH loaded AS $loaded_rows
FROM $numbered_rows
