"""Table-level jobs: silver transforms, incremental processing, loads, marts, reports and boards."""
