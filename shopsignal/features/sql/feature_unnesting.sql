-- Two select items that turn a feature row into one row per feature.
unnest(['view_count', 'cart_count', 'total_session_value', 'session_duration_seconds']) AS feature,
unnest([view_count, cart_count, total_session_value, session_duration_seconds]::DOUBLE[]) AS value
