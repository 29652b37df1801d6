"""Data quality audits of lines, delivered files and region names."""
