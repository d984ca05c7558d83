"""Jobs over landed tables.  Each function takes a session and the folder that
holds the tables (one ``<name>.parquet`` dataset per table) and returns a
DataFrame; jobs that also write take an output location."""
