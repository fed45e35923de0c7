"""Jobs that read and write warehouse tables, and the named query entry points."""
