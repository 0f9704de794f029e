"""Protected datasets and audits: sensitive-data scans, masking, grants and lineage."""
