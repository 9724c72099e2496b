SELECT DISTINCT * FROM ({{ingest_topic_stream}}) WHERE user_session <> ''
