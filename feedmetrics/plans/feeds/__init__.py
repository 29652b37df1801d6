"""Jobs that profile, split and scale up raw text feeds."""
