"""Reports and models over reads, roads and studies. They take and return DataFrames."""
