"""Cross-topic jobs: the raw build, the mart build and their downstream consumers."""
