"""DataFrame and table operators for reads, validation, updates, maintenance and reporting."""
