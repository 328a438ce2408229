"""End-to-end jobs that take paths and models, write their outputs and report the results."""
