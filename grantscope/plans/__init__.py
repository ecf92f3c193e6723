"""Jobs over a folder of raw tables: one function per published query, and
the full refresh that rebuilds every output."""
