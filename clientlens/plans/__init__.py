"""Jobs: each reads a folder of exports and returns one result DataFrame."""
