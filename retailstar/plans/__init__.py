"""End-to-end jobs composed from the operators: star build, CSV load, reports, training, merges."""
