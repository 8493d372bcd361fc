"""Query plan patterns that tolerate heavily skewed keys."""
