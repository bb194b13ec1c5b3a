"""Sources and sinks: dump reader, landing layout, lookups and the warehouse."""
