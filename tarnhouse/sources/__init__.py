"""Warehouse sources and sinks: landing files, inboxes and exports."""
