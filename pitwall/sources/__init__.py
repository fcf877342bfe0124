"""Raw tables, landed API pages, the Parquet lake and CSV export."""
