"""DataFrame-to-DataFrame operators; each accepts batch input and most accept streams."""
