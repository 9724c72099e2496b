"""Session feature table, point-in-time features and feature profiling."""
