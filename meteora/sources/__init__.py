"""Reading tables and delimited files; writing reports and tables."""
