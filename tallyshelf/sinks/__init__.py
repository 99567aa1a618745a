"""Writers for exported results."""
