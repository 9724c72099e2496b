"""Schemas of the tables shared between jobs, as DDL strings."""

EVENT_SCHEMA = (
    "event_time string, event_type string, product_id bigint, category_id string, "
    "user_id bigint, user_session string, price double"
)
MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, broker_time timestamp, payload binary"
)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, user_session string, view_count double, "
    "cart_count double, total_session_value double, session_duration_seconds double"
)
FEATURE_SCHEMA = (
    "user_session string, view_count bigint, cart_count bigint, total_session_value double, "
    "session_duration_seconds bigint, label int"
)
SCORE_SCHEMA = (
    "user_session string, run_id bigint, scored_at timestamp, score double, label int"
)
RUN_SCHEMA = (
    "run_id bigint, model_name string, model_version int, started_at timestamp, "
    "registered_at timestamp, num_trees int, max_depth int, logged_auc double, experiment_name string"
)
NODE_SCHEMA = (
    "run_id bigint, tree_no int, node_no int, feature_index int, threshold double, "
    "left_no int, right_no int, weight_0 double, weight_1 double"
)
TRIAL_SCHEMA = (
    "experiment string, model_kind string, num_trees int, max_depth int, roc_auc double, "
    "recorded_at timestamp"
)

EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "user_id",
    "user_session",
    "price",
)
ID_COLUMNS = ("product_id", "user_id")
NUMBER_COLUMNS = (*ID_COLUMNS, "price")
TEXT_COLUMNS = tuple(name for name in EVENT_COLUMNS if name not in NUMBER_COLUMNS)

# Model input features. Order matters: saved trees reference features by their index in this tuple.
FEATURE_COLUMNS = (
    "view_count",
    "cart_count",
    "total_session_value",
    "session_duration_seconds",
)
