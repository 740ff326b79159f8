"""DataFrame-to-DataFrame operators; no I/O beyond what their callers pass in."""
