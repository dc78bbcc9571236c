"""Training, storage, scoring and evaluation of the three fraud models."""
