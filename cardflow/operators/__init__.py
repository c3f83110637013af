"""DataFrame-to-DataFrame operators of the transaction pipeline."""
