"""Machine learning models. Per-device parameters are stored as DataFrame rows, so models scale with the fleet."""
