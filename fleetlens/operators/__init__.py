"""DataFrame building blocks of the curated views."""
