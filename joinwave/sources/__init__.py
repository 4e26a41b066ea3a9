"""Data sources and sinks: tables, change logs, scratch storage and result stores."""
