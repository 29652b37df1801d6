"""Jobs that parse, validate and consolidate text reports archived by other sites."""
