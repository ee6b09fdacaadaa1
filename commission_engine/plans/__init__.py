"""Table and report plans built from feeds and operators."""
