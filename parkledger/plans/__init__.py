"""Jobs that persist tables: raw loads, fact builds, upserts, marts, refresh runs."""
