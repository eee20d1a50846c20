"""Sources and sinks: stored tables, the live topic, archive files, writers."""
