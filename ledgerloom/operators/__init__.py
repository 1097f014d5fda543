"""DataFrame-to-DataFrame operators of the chain warehouse."""
