"""Sources and sinks: landed tables, availability cells, feed payloads, files and snapshots."""
