"""DataFrame -> DataFrame operators over the typed tables."""
