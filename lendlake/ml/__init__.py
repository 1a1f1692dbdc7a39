"""Models trained on the protocol's history. Predictions use only rows from before their cutoff."""
