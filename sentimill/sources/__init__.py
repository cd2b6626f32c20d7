"""Table readers, CSV records from export lines or files, and sinks for
feature sets and models."""
