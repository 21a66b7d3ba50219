-- Games with a home-vs-away label.
SELECT game_id, game_date, season, home_team, away_team,
       home_team || ' vs ' || away_team AS matchup,
       game_status, home_score, away_score
FROM games
