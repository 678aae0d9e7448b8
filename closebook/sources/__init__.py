"""Data sources and sinks: directories, catalogs, databases and text files."""
