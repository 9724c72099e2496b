"""Command-line interface with one command per job. All paths are passed as options."""
