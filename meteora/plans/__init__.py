"""Named jobs over a folder of tables, with their parameters."""
