"""A Spark data source for web archives (WARC 1.0 and 1.1), and page archiving with payload deduplication."""
