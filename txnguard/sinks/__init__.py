"""Writers for tables (Parquet or JDBC) and message topics (Kafka or files)."""
