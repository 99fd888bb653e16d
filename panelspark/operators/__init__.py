"""DataFrame-to-DataFrame operators over panels of series."""
