"""DuckDB SQL batch equivalents of the final output tables of `rallyframe.queries.streams`."""

from rallyframe.queries.inputs_sql import (
    MESSAGE_CTES,
    WITH_SEASON_FILES,
    WITH_SIDES,
    expand_template,
    player_sides_sql,
)

STREAM_SEASON_FILES = f"""{WITH_SEASON_FILES}
SELECT file_name, * EXCLUDE (file_name) FROM ({player_sides_sql("accepted", "file_name")})"""

STREAM_MATCH_UPSERTS = f"""WITH {MESSAGE_CTES}
SELECT tourney_id, match_num, feed_id, voided, annee, winner_name, loser_name, score, minutes,
       w_ace, l_ace, messages
FROM deciding"""

STREAM_SEASON_MEANS = f"""WITH {MESSAGE_CTES}
SELECT name, annee, count(*) AS sides, {expand_template("avg({x}) AS {x}_sea")}
FROM ({player_sides_sql("deciding", "voided")}) WHERE name IS NOT NULL AND NOT voided GROUP BY ALL"""

STREAM_CAREER_DEVIATIONS = f"""{WITH_SIDES}, {MESSAGE_CTES},
careers AS (SELECT name, count(*) AS n, {expand_template("avg({x}) AS {x}_car")} FROM sides GROUP BY name)
SELECT feed_id, result, name, coalesce(n, 0) AS career_sides, {expand_template("{x} - {x}_car AS {x}_diff_c")}
FROM ({player_sides_sql("messages", "feed_id, voided")}) LEFT JOIN careers USING (name)
WHERE name IS NOT NULL AND NOT voided"""

STREAM_WEEKLY_ACTIVITY = f"""WITH {MESSAGE_CTES},
judged AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(sent_at)))::DATE AS week_start,
           epoch_us(received_at) - epoch_us(sent_at) > 168 * 3600000000 AS is_late,
           NOT is_late AND NOT voided AS is_result
    FROM messages)
SELECT week_start, count(*) FILTER (is_result) AS results,
       count(*) FILTER (voided AND NOT is_late) AS withdrawals,
       count(*) FILTER (is_late) AS late_messages,
       coalesce(sum(w_ace) FILTER (is_result), 0)
           + coalesce(sum(l_ace) FILTER (is_result), 0) AS aces,
       avg(minutes) FILTER (is_result) AS minutes_mean
FROM judged GROUP BY week_start"""

STREAM_RIVALRY_ALERTS = """
SELECT least(winner_name, loser_name) AS player_a, greatest(winner_name, loser_name) AS player_b,
       count(*) AS meetings, count(*) FILTER (winner_name < loser_name) AS a_wins,
       list(tourney_date ORDER BY tourney_date)[8] AS reached_date
FROM tour_matches
WHERE tourney_id IS NOT NULL AND tourney_date IS NOT NULL AND winner_name <> loser_name
GROUP BY ALL HAVING count(*) >= 8"""
