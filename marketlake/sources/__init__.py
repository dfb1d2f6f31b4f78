"""Sources: raw table reads and parsers of landed feed responses."""
