WITH accounts AS (SELECT game_name, uid, min(reg_date) AS reg_date FROM users GROUP BY ALL),
games AS (SELECT game_name, count(*) AS accounts FROM accounts GROUP BY ALL),
both_games AS (
    SELECT a.game_name AS first_game, b.game_name AS second_game, b.reg_date - a.reg_date AS lead
    FROM accounts a JOIN accounts b USING (uid)
)
SELECT a.game_name AS game_a, b.game_name AS game_b, a.accounts AS accounts_a,
       b.accounts AS accounts_b, count(lead) AS shared, count(*) FILTER (lead > 0) AS a_first,
       count(*) FILTER (lead < 0) AS b_first,
       count(lead) / (a.accounts + b.accounts - count(lead)) AS jaccard
FROM games a
JOIN games b ON a.game_name < b.game_name
LEFT JOIN both_games ON first_game = a.game_name AND second_game = b.game_name
GROUP BY a.game_name, b.game_name, a.accounts, b.accounts
