"""Jobs over whole tables: each function takes a session and a data folder
holding the parquet tables and returns a result DataFrame."""
