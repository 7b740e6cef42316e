"""Jobs and queries bound to a folder of input tables (``<name>.parquet`` files)."""
