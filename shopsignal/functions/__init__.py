"""Column expressions for event timestamps, event metrics, CSV cells and JSON messages."""
