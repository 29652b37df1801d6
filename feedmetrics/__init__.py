"""Validated, audited and routed visitor metrics from delimited store feeds, on Spark."""
