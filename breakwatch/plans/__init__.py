"""Named jobs and reports: each reads the tables under a folder and returns a DataFrame."""
