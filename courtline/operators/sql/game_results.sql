-- Latest score per event and the side currently ahead, else push.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY event_id ORDER BY last_update DESC NULLS LAST, score_record_id DESC
           ) AS rn
    FROM scores
)
SELECT event_id, home_team, away_team, home_score, away_score, completed,
       CASE WHEN home_score > away_score THEN home_team
            WHEN away_score > home_score THEN away_team
            ELSE 'push' END AS winning_team
FROM ranked
WHERE rn = 1
