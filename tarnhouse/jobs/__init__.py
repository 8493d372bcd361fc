"""End-to-end jobs that write and validate tables and are safe to rerun after an interruption."""
