"""Jobs: each reads the credit tables from a folder and returns one result DataFrame."""
