SELECT match_id, rule, competition, season
FROM $current_matches, LATERAL (
    VALUES ('MISSING_SCORE', home_score IS NULL OR away_score IS NULL),
        ('NEGATIVE_SCORE',
            home_score < 0 OR away_score < 0 OR home_score_ht < 0 OR away_score_ht < 0),
        ('UNKNOWN_RESULT', home_result NOT IN ('WIN', 'DRAW', 'LOSS')),
        ('RESULT_MISMATCH',
            MAP {'WIN': 1, 'DRAW': 0, 'LOSS': -1}[home_result] <> sign(home_score - away_score)),
        ('HALF_TIME_ABOVE_FULL', home_score_ht > home_score OR away_score_ht > away_score),
        ('SELF_MATCH', home_team_id = away_team_id)
) AS rules (rule, broken)
WHERE status = 'FINISHED' AND broken
