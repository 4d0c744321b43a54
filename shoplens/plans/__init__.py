"""Named jobs: each reads the shop's tables from a folder, runs operators
with default parameters and returns a DataFrame.  Jobs that store results
take the output folders as arguments."""
