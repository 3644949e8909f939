"""Master data management: deduplication, company hierarchies, profiling and type prediction."""
