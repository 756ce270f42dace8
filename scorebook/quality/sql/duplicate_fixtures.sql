WITH matches AS $current_matches
SELECT one.match_id, other.match_id AS other_match_id, competition, home_team_id, away_team_id,
    abs(epoch_us(one.match_timestamp) - epoch_us(other.match_timestamp)) // 1000000
        AS seconds_apart,
    coalesce(one.status = 'FINISHED' AND other.status = 'FINISHED', false) AS counted_twice
FROM matches AS one JOIN matches AS other USING (competition, home_team_id, away_team_id)
WHERE one.match_id < other.match_id
    AND abs(epoch(one.match_timestamp) - epoch(other.match_timestamp)) <= 72 * 3600
