-- Every logged request, with its features as the list x.
SELECT *, [view_count, cart_count, total_session_value, session_duration_seconds] AS x,
    len([value FOR value IN x IF isfinite(value)]) = 4 AS is_valid
FROM scoring_requests
