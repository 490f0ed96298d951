"""Readers and writers: explicit-schema feeds, JDBC, and the versioned star store."""
