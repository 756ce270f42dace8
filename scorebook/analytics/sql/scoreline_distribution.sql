SELECT competition, season, home_score, away_score, count(*) AS matches,
    count(*) / sum(count(*)) OVER (PARTITION BY competition, season) AS share,
    rank() OVER (PARTITION BY competition, season ORDER BY count(*) DESC) AS frequency_rank
FROM $current_matches
WHERE status = 'FINISHED' AND home_score >= 0 AND away_score >= 0
GROUP BY competition, season, home_score, away_score
