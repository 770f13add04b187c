"""Jobs: each reads the feeds of a lake folder and returns a DataFrame."""
