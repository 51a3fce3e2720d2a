WITH tokens AS (
    SELECT token, count(DISTINCT campaign_name) AS campaigns, count(*) AS staged_rows,
           sum(spend_value) AS spend
    FROM valued_staging
    WHERE side = 'stored' AND token IS NOT NULL
      AND token NOT IN (SELECT game_name FROM user_registry)
    GROUP BY ALL
),
suggested AS (
    SELECT *, (SELECT game_name FROM (SELECT DISTINCT game_name FROM user_registry)
               WHERE levenshtein(token, game_name) <= 2
               ORDER BY levenshtein(token, game_name), game_name LIMIT 1) AS suggestion
    FROM tokens
)
SELECT *, levenshtein(token, suggestion)::INT AS distance FROM suggested
