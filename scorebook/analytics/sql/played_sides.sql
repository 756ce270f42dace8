-- The sides of the current matches that are finished.
FROM $current_sides WHERE status = 'FINISHED'
