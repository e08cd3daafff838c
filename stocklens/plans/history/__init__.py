"""Stock history reconstructed from the stock movements in system B."""
