"""Reading the shop's tables and raw files, and writing sinks."""
