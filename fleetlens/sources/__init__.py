"""Input tables, declared schemas and readers/writers of delivered files."""
