"""Jobs: table builders, loads, analyst queries, data-quality reports and models."""
