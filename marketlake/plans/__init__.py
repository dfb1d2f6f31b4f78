"""End-to-end plans: each reads the raw tables of a folder and returns one result."""
