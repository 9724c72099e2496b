WITH owners AS (SELECT user_session, min(user_id) AS user_id FROM events_raw GROUP BY user_session)
SELECT sessions.*, group_id,
    (('0x' || md5(coalesce(group_id::VARCHAR, user_session))[:8])::BIGINT % 10)::INTEGER AS split_bucket,
    if(split_bucket >= 8, 'test', 'train') AS split_name
FROM ({{session_features}}) sessions
JOIN owners USING (user_session)
LEFT JOIN ({{linked_user_groups}}) USING (user_id)
