"""Output sinks. All writes are idempotent, so retrying after a failure neither loses nor duplicates rows."""
