-- An expression: event_time in epoch seconds, or null if it is not a valid time.
CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
      AND NOT starts_with(event_time, '0000')
     THEN epoch(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))::BIGINT END
