"""Input table schemas, key columns and mirror limits."""

MAX_PACKET_BYTES = 262_144
"""Maximum size that a hub accepts for a single send, and therefore for a single event."""

BATCH_MS = 5_000
"""Default interval between a mirror's micro-batches."""

STATE_BLOCK_MS = 6 * 60 * 60 * 1_000
STATE_BLOCK_SHIFT = 24
"""Streaming state is partitioned into blocks of six hours, or of ``2 ** 24`` offsets within one partition."""

PARTITION_KEYS = ["topic", "src_partition"]
RECORD_KEYS = [*PARTITION_KEYS, "src_offset"]
GROUP_PARTITION_KEYS = ["group_id", *PARTITION_KEYS]
GROUP_RECORD_KEYS = ["group_id", *RECORD_KEYS]

OFFSET_FIRST_KEYS = ["src_offset", *PARTITION_KEYS]
"""Record keys ordered for sort-based joins and aggregations, which are fastest with a high-cardinality leading key."""

PARTITION_FIELDS = "topic string, src_partition int"
RECORD_FIELDS = f"{PARTITION_FIELDS}, src_offset bigint"
EVENT_FIELDS = "body binary, properties map<string,string>"
POSITION_FIELDS = f"{PARTITION_FIELDS}, next_offset bigint"
HEADERS_TYPE = "array<struct<header_key:string,header_value:binary>>"

TABLES = {
    "log_records": (
        f"{RECORD_FIELDS}, record_key binary, record_value binary, headers {HEADERS_TYPE}, "
        "created_at timestamp, arrived_at timestamp"
    ),
    "hub_deliveries": (
        "delivery_id bigint, group_id string, hub_name string, hub_partition int, batch_id bigint, "
        f"send_id bigint, {RECORD_FIELDS}, enqueued_at timestamp, {EVENT_FIELDS}"
    ),
    "offset_commits": f"commit_id bigint, group_id string, {POSITION_FIELDS}, batch_id bigint, committed_at timestamp",
    "send_attempts": (
        f"send_id bigint, attempt_no int, group_id string, batch_id bigint, {PARTITION_FIELDS}, worker string, "
        "n_events int, n_bytes bigint, started_at timestamp, duration_ms bigint, outcome string"
    ),
    "partition_marks": f"{PARTITION_FIELDS}, polled_at timestamp, start_offset bigint, end_offset bigint",
    "mirror_jobs": (
        "job_id bigint, batch_duration string, hub_conn string, hub_name string, topics string, "
        "broker_list string, zookeeper string, group_id string, adapter_name string, settings_name string, "
        "compression string, forced boolean"
    ),
    "consumer_settings": "settings_name string, setting string, setting_value string",
    "topic_formats": "topic string, key_format string, value_format string, compacted boolean",
}
