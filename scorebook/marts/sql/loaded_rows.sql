-- The load table with its kick-offs as zone-less UTC times, like all times in these statements.
SELECT * REPLACE (make_timestamp(epoch_us(match_timestamp)) AS match_timestamp) FROM raw_matches
