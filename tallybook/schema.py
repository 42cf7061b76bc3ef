"""Column names and schemas shared across jobs."""

# Grouping key of the totals: each row aggregates the impressions with the same values in these columns.
ROLLUP_KEY = (
    "date",
    "track_id",
    "page_id",
    "search_term",
    "block_id",
    "region",
    "platform",
)

_KEY_COLUMNS = (
    "date timestamp, track_id string, page_id string, search_term string, block_id string, "
    "region int, platform string"
)

TOTALS_SCHEMA = f"{_KEY_COLUMNS}, max_position int, count_event bigint"

# Columns common to every archive. Any extra log fields follow them.
ARCHIVE_SCHEMA = (
    "source_stem string, date timestamp_ntz, track_id string, page_id string, block_id string, "
    "search_term string, position string, region tinyint, platform string, shop_id bigint, "
    "app_version string, sponsored boolean, distance_km decimal(6,2), tags array<string>, "
    "device struct<platform:string,model:string>"
)

IMPRESSIONS_SCHEMA = (
    "record_id bigint, received_at timestamp, fluentd_time string, track_id string, page_id string, "
    "block_id string, search_term string, position string, region string, platform string, "
    "http_host string, event_name string, utm_term string, parent_dish_id bigint"
)

# Schemas of the tables in a data directory, each stored as NAME.parquet.
INPUT_TABLES = {
    "impressions": IMPRESSIONS_SCHEMA,
    "landing_files": "file_name string, size_bytes bigint, landed_at timestamp",
    "log_lines": "file_name string, line_no bigint, payload string",
    "gzip_files": "file_name string, landed_at timestamp, content binary",
    "gzip_redeliveries": "file_name string, landed_at timestamp, content binary",
    "archive_files": "file_name string, written_at timestamp",
    "archived_impressions": ARCHIVE_SCHEMA,
    "stored_totals": TOTALS_SCHEMA,
    "rollup_batches": f"batch_id bigint, attempt int, {_KEY_COLUMNS}, max_position string, count_event bigint",
    "run_log": "dt date, dag_id string",
    "run_requests": "request_id bigint, dag_id string, ts_nodash string",
}
