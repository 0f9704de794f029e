"""Data-quality rules, cross-table checks, quarantine and fail-closed promotion."""
