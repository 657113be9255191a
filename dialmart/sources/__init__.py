"""Reading, loading and publishing tables, and parsing delivered contact files."""
