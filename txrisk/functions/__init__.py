"""Row-level column expressions shared by batch and streaming jobs."""
