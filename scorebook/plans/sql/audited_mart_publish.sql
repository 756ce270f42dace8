WITH newest AS (SELECT max(execution_date) FROM raw_matches), staged AS (
    SELECT DISTINCT ON (version, competition, season, match_id) *,
        {'version': version, 'competition': competition, 'season': season} AS league
    FROM $match_rows, (VALUES ('live'), ('candidate')) AS versions (version)
    WHERE version = 'candidate' OR execution_date < (FROM newest)
    ORDER BY age
), teams AS $ranked_teams, failures (league, test) AS (
    SELECT league, 'home' FROM staged WHERE home_team_id IS NULL
    UNION ALL SELECT league, 'away' FROM staged WHERE away_team_id IS NULL
    UNION ALL SELECT league, 'status' FROM staged
    WHERE status IN (SELECT value FROM $check_accepted_values) GROUP BY league, status
    UNION ALL SELECT league, 'points' FROM teams WHERE total_points IS NULL
    UNION ALL SELECT league, 'unique' FROM teams GROUP BY league, team_id HAVING count(*) > 1
), tests AS (
    SELECT league.competition, league.season, test,
        count(*) FILTER (league.version = 'live') AS earlier, count(*) - earlier AS later
    FROM failures
    GROUP BY 1, 2, 3
), leagues AS (
    SELECT competition, season, max(execution_date) = (FROM newest) AS touched
    FROM raw_matches
    GROUP BY competition, season
), decisions AS (
    SELECT competition, season,
        CASE WHEN NOT touched THEN 'UNTOUCHED' WHEN bool_or(later > earlier) THEN 'HELD'
            ELSE 'PUBLISHED' END AS decision,
        coalesce(sum(earlier), 0)::BIGINT AS failures_before,
        coalesce(sum(later), 0)::BIGINT AS failures_after
    FROM leagues LEFT JOIN tests USING (competition, season)
    GROUP BY competition, season, touched
), totals AS (
    SELECT league, sum(fact) AS facts, sum(1 - fact) AS team_count, sum(earned) AS earned
    FROM (
        SELECT league, 1 AS fact, home_points + away_points AS earned FROM $awarded_points
        UNION ALL SELECT league, 0, NULL FROM teams
    )
    GROUP BY league
)
SELECT decisions.*, coalesce(facts, 0)::BIGINT AS fact_rows,
    coalesce(team_count, 0)::BIGINT AS team_rows, coalesce(earned, 0)::BIGINT AS points
FROM decisions
LEFT JOIN totals ON league.competition = competition AND league.season = season
    AND league.version = if(decision = 'PUBLISHED', 'candidate', 'live')
