SELECT * EXCLUDE (competition, year, month) FROM $delivered_entries WHERE competition = 'PL'
