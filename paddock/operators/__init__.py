"""Table operators: row-level changes, sinks and version history."""
