"""Query plan helpers that handle data skew and tolerate executor loss."""
