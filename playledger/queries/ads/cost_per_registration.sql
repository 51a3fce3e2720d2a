WITH bought AS (
    SELECT day, game_name, os, sum(spend) AS spent, sum(installs) AS installed
    FROM costs GROUP BY ALL
),
joined AS (
    SELECT reg_date, game_name, os, count(*) AS arrivals FROM users GROUP BY ALL
)
SELECT coalesce(day, reg_date) AS day, coalesce(b.game_name, j.game_name) AS game_name,
       coalesce(b.os, j.os) AS os, coalesce(spent, 0) AS spend, coalesce(installed, 0) AS installs,
       coalesce(arrivals, 0) AS new_users, spend / arrivals AS cost_per_user,
       new_users / nullif(installed, 0) AS users_per_install
FROM bought b
FULL JOIN joined j ON day = reg_date
    AND b.game_name IS NOT DISTINCT FROM j.game_name AND b.os IS NOT DISTINCT FROM j.os
