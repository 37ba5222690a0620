"""SQL statements (DuckDB dialect, views named after the tables) of what some jobs return.

They state each result independently of the Spark code, for comparing the
two on the same tables.
"""

from sylva.plans import models, replies, requests, runs, specimens

STATEMENTS = {
    "cast_features": specimens.CAST_FEATURES_SQL,
    "assemble_vector": specimens.ASSEMBLE_VECTOR_SQL,
    "feature_profile": specimens.FEATURE_PROFILE_SQL,
    "dedupe_requests": requests.DEDUPE_REQUESTS_SQL,
    "unanswered_requests": replies.UNANSWERED_REQUESTS_SQL,
    "ingest_lag_report": replies.INGEST_LAG_REPORT_SQL,
    "top_clients": replies.TOP_CLIENTS_SQL,
    "top_error_messages": replies.TOP_ERROR_MESSAGES_SQL,
    "run_duration_stats": runs.RUN_DURATION_STATS_SQL,
    "argmax_class": models.ARGMAX_CLASS_SQL,
}
