SELECT * FROM budget_staging
-- becomes ads_staging
WITH daily AS (
    SELECT campaign_name, game_name, os, day,
           sum(spend)::DOUBLE AS spent, greatest(sum(installs)::DOUBLE, 0) AS gained
    FROM costs GROUP BY ALL HAVING sum(spend) > 0
),
fitted AS (
    SELECT campaign_name, game_name, os, sum(gained) AS known_installs, list(spent) AS spends,
           least(greatest((regr_sxy(ln(gained + 0.5), ln(spent)) + 2 * 0.7)
                          / (regr_sxx(ln(gained + 0.5), ln(spent)) + 2), 0.1), 0.95) AS elasticity
    FROM daily WHERE day <= DATE '2024-02-29'
    GROUP BY campaign_name, game_name, os HAVING max(day) > DATE '2024-02-22'
),
predicted AS (
    SELECT d.*, elasticity, known_installs / list_sum(spends) * spent AS by_average,
           known_installs / list_sum([pow(one, elasticity) FOR one IN spends])
               * pow(spent, elasticity) AS by_curve
    FROM daily d
    JOIN fitted f ON d.campaign_name IS NOT DISTINCT FROM f.campaign_name
                 AND d.game_name IS NOT DISTINCT FROM f.game_name AND d.os IS NOT DISTINCT FROM f.os
    WHERE day > DATE '2024-02-29'
)
SELECT campaign_name, game_name, os, elasticity, count(*)::INT AS days_tested,
       sum(gained) AS installs, sum(by_curve) AS predicted_installs,
       sum(abs(by_curve - gained)) AS curve_error, sum(abs(by_average - gained)) AS flat_error
FROM predicted GROUP BY ALL
