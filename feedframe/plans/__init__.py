"""Ready-made jobs: each reads a folder of the feed's Parquet tables and
returns one result table.  They are thin compositions of the operators."""
