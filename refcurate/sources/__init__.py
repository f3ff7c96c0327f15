"""Sources and sinks: delimited and request files, outside lists, release files, snapshots."""
