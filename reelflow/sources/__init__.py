"""Sources and sinks: landed feeds, raw CSV files and the versioned silver tables."""
