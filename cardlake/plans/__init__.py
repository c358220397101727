"""End-to-end jobs: exports, incremental exports, producer runs and audits."""
