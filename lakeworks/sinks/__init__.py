"""Writers and table layouts. All writes are idempotent, so reruns do not add duplicates."""
