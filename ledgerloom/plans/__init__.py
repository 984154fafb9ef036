"""Layer pipelines: raw -> silver -> gold -> reports, each step published atomically."""
