"""Jobs: the full rebuild, incremental refresh, landing, panel answering and the query catalog."""
