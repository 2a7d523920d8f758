"""Table readers, writers and the shared work folder."""
