"""End-to-end jobs: each reads the metering tables of a folder and returns a DataFrame."""
