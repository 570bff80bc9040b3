"""Writers for slot-partitioned silver tables, loaded tables and marts."""
