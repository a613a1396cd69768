"""Models: least squares, small networks and fixed-weight scoring as column expressions."""
