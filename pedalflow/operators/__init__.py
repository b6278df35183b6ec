"""General operators built from DataFrame primitives: summaries, scans, positions, range joins."""
