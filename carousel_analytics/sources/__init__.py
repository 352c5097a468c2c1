"""Reading and writing the carousel tables: raw landed files, day-partitioned source tables,
the product table and the quarantine of lines that fail to parse."""
