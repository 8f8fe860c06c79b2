"""Sources and sinks: positional CSV loading, staging writes, full refresh by swap,
typed landing, constraint checks, append-only audit, idempotent appends and batch loads."""
