"""Readers and writers: stored tables, the day-partitioned lake and JDBC stores."""
