"""Declared schemas of the tables that the jobs read and write."""

FILE = ("vendor", "dt", "file_name")
POSITION = (*FILE, "line_no")
PRICE_COLUMNS = ("price_rand", "discounted_price_rand", "original_price_rand")
CANONICAL_COLUMNS = ("product_name", *PRICE_COLUMNS)
SILVER_PARTITIONS = ("observed_date", "vendor_folder")
DRIFT_KINDS = ("new_field", "type_change")

# Maximum lengths, in characters, of the string columns in the warehouse's silver and drift log tables.
MAX_VENDOR_LENGTH = 50
MAX_NAME_LENGTH = 200
MAX_FIELD_LENGTH = 100
MAX_LABEL_LENGTH = 20

VENDOR_CONNECTORS = "vendor string, segment string"
FIELD_MAP = "vendor string, raw_field string, canonical_field string"
SCHEMA_REGISTRY = "vendor string, field string, known_type string"
VENDOR_FEED = "record_id bigint, vendor string, run_date date, fetched_at timestamp, payload string"
BRONZE_LINES = "vendor string, dt date, file_name string, line_no bigint, line string"
# Top-level JSON fields of a bronze line. Values are read as strings so a type mismatch cannot affect other fields.
ENVELOPE = "vendor string, scraped_at string, raw_payload map<string,string>"
CRAWL_REQUESTS = "request_id bigint, run_date date, url string, requested_at timestamp"
ROBOTS_FILES = "host string, run_date date, status int, body string"

_CANONICAL = (
    "product_name string, price_rand decimal(10,2), discounted_price_rand decimal(10,2), "
    "original_price_rand decimal(10,2), extras string"
)
PRODUCT_PRICE = (
    f"id bigint, vendor string, {_CANONICAL}, schema_drift_fields array<string>, "
    "observed_at timestamp, ingested_at timestamp"
)
SCHEMA_DRIFT_LOG = "id bigint, vendor string, field string, kind string, old_type string, new_type string, detected_at timestamp"

# Lineage columns: a row's source line, plus its feed position if this pipeline landed it.
# All are null for historical rows registered from existing files rather than ingested.
ORIGIN_TYPES = {
    "dt": "date",
    "file_name": "string",
    "line_no": "bigint",
    "record_id": "bigint",
    "fetched_at": "timestamp",
}
_ORIGIN = "dt date, file_name string, line_no bigint, record_id bigint"
SILVER = f"{PRODUCT_PRICE}, {_ORIGIN}"
DRIFT_LOG = f"{SCHEMA_DRIFT_LOG}, {_ORIGIN}"
QUARANTINE = (
    f"vendor string, {_ORIGIN}, fetched_at timestamp, reason string, text string"
)
LOADED_FILES = "vendor string, dt date, file_name string"
STAGED_LINES = (
    f"vendor string, {_ORIGIN}, split_start bigint, {_CANONICAL}, observed_at timestamp, "
    "shape array<struct<field: string, value_type: string>>, reason string, text string"
)
STAGED_SPLITS = f"{LOADED_FILES}, split_start bigint, to_file bigint, to_load bigint"
STAGED_EVENTS = f"vendor string, {_ORIGIN}, field string, field_no int, kind string, old_type string, new_type string"

PRICE_COMPARISON = (
    "product_name string, vendor string, effective_price_rand decimal(10,2), cheapest_price_rand decimal(10,2), "
    "premium_over_cheapest_rand decimal(11,2), observed_at timestamp, is_discounted boolean, id bigint"
)
VENDOR_POSITION = (
    "vendor string, products_listed bigint, times_as_cheapest bigint, cheapest_win_share decimal(4,3), "
    "avg_premium_over_cheapest_rand decimal(11,2), max_premium_over_cheapest_rand decimal(11,2), "
    "products_discounted bigint, discounted_share decimal(4,3)"
)
PRICE_TREND = (
    "trend_key string, price_date date, vendor string, observation_count bigint, "
    "avg_effective_price_rand decimal(10,2), min_effective_price_rand decimal(10,2), "
    "max_effective_price_rand decimal(10,2), last_ingested_at timestamp, build_no int"
)
DRIFT_SUMMARY = "vendor string, field string, kind string, old_type string, new_type string, detected_at timestamp"
CURRENT_PRICE = (
    "product_name string, vendor string, id bigint, effective_price_rand decimal(10,2), is_discounted boolean, "
    "observed_at timestamp, first_observed_at timestamp, observations bigint"
)
PRICE_HISTORY = (
    "vendor string, product_name string, valid_from date, valid_to date, effective_price_rand decimal(10,2), "
    "days_seen bigint, is_current boolean, last_seen date, last_ingested_at timestamp"
)
PRODUCT_CLUSTERS = "product_name string, cluster_name string, cluster_size bigint"
MATCHED_COMPARISON = (
    "cluster_name string, vendor string, product_name string, effective_price_rand decimal(10,2), "
    "cheapest_price_rand decimal(10,2), premium_over_cheapest_rand decimal(11,2), vendors bigint"
)
PRODUCT_SKETCHES = "vendor string, week date, observations bigint, sketch binary"
CATEGORY_MODEL = "word string, category string, weight double"
REMOVED_ROWS = f"{SILVER}, kept_id bigint"
REJECTED_ROWS = (
    "source string, id bigint, vendor string, reason string, row_json string"
)
CRAWL_PLAN = (
    "request_id bigint, run_date date, host string, url string, reason string, slot bigint, "
    "planned_at timestamp, wait_seconds double"
)
BLOCKED_URLS = (
    "request_id bigint, run_date date, host string, url string, reason string"
)

FIRST_FETCHES = (
    "vendor string, run_date date, fingerprint binary, first_fetched_at timestamp"
)
FEED_QUALITY = (
    "vendor string, window_start timestamp, feed_rows bigint, bad_payloads bigint, no_name bigint, "
    "no_price bigint, usable_share double"
)
LAST_LOADS = "vendor string, ingested_at timestamp"
LOAD_GAPS = "vendor string, silent_from timestamp, resumed_at timestamp, silent_seconds bigint, severity string"
WATCHED_PRICES = (
    "product_name string, vendor string, observed_at timestamp, ingested_at timestamp, id bigint, "
    "effective_price_rand decimal(10,2)"
)
PRICE_DROPS = (
    "id bigint, vendor string, product_name string, observed_at timestamp, previous_id bigint, "
    "old_price_rand decimal(10,2), new_price_rand decimal(10,2)"
)
