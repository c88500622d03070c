"""Log queries: multiline merging, parsing, storage and search."""
