WITH RECURSIVE visits AS (
    SELECT DISTINCT user_session, user_id FROM events_raw WHERE user_session <> '' AND user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM visits a JOIN visits b USING (user_session)
), reached (user_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reached JOIN links ON one = user_id WHERE other > origin
), members AS (
    SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT user_session) AS group_sessions
    FROM members JOIN visits USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_sessions FROM members JOIN sizes USING (group_id)
