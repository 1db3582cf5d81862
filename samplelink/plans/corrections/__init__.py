"""Apply late-arriving capture corrections to stored tables without a full rebuild."""
