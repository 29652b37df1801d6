"""Jobs that load the raw feed into tables and keep them up to date."""
