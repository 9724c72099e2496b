SELECT *, (('0x' || md5(user_session)[:8])::BIGINT % 10)::INTEGER AS split_bucket,
    if(split_bucket >= 8, 'test', 'train') AS split_name
FROM labeled_sessions
