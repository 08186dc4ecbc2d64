"""Event types, required message fields and input table schemas."""

# The funnel's steps, in order. No other event type is accepted.
VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
ORDER = "order_placed"
EVENT_TYPES = (VIEW, ADD_TO_CART, ORDER)

# Required message fields, in the order they are published.
EVENT_FIELDS = ("event_type", "user_id", "session_id", "sku", "price", "timestamp")

# Prices of this magnitude or greater are invalid. The limit keeps exact sums from overflowing.
PRICE_LIMIT = 1e15

TOPIC_MESSAGES_SCHEMA = (
    "partition_id BIGINT, message_offset BIGINT, payload BINARY, appended_at TIMESTAMP"
)
OFFSET_COMMITS_SCHEMA = (
    "group_id STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
)
RAW_EVENTS_SCHEMA = "event_json STRING, ingested_at TIMESTAMP"
STAGED_EVENTS_SCHEMA = (
    "user_id STRING, session_id STRING, event_type STRING, sku STRING, price DOUBLE, "
    "event_at TIMESTAMP, ingested_at TIMESTAMP"
)
SENT_EVENTS_SCHEMA = (
    "event_type STRING, user_id STRING, session_id STRING, sku STRING, price DOUBLE, "
    "event_at TIMESTAMP"
)
PRICE_LIST_SCHEMA = "sku STRING, price DOUBLE, valid_from TIMESTAMP"
USER_REVIEWS_SCHEMA = (
    "review_id BIGINT, user_id STRING, verdict STRING, reviewed_at TIMESTAMP"
)

INPUT_TABLE_SCHEMAS = {
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "raw_events": RAW_EVENTS_SCHEMA,
    "event_history": STAGED_EVENTS_SCHEMA,
    "sent_events": SENT_EVENTS_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
    "user_reviews": USER_REVIEWS_SCHEMA,
}
