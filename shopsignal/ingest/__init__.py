"""Convert CSV exports to messages and validate messages on the topic."""
