"""Generic DataFrame operators: latest-record selection, JSON explode, keyed upsert, graphs."""
