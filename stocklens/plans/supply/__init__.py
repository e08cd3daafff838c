"""Supply chain analysis: suppliers, transfers and replenishment."""
