"""Jobs: wire tables to operators, write the lake zones and the reporting table."""
