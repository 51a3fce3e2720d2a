WITH runs AS (
    SELECT *, [length(run) FOR run IN string_split(bitmap, '0')] AS streaks,
           [length(run) FOR run IN string_split(bitmap, '1')] AS gaps
    FROM players
)
SELECT game_name, os, uid, reg_date, list_sum(streaks)::INT AS active_days,
       DATE '2024-02-29' - gaps[-1]::INT AS last_active, list_max(streaks)::INT AS longest_streak,
       streaks[-1]::INT AS current_streak, list_max(gaps)::INT AS longest_gap,
       len([gap FOR gap IN gaps[:-2] IF gap >= 7])::INT AS comebacks
FROM runs
