"""Row-level logic as Spark SQL expressions. Functions take and return SQL expression strings."""
