"""End-to-end jobs over a folder of catalogue tables."""
