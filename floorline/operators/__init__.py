"""DataFrame -> DataFrame steps of the floor computation."""
