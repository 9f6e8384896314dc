"""Writers: text files, console previews, JDBC tables, message topics and the
versioned Parquet table store."""
