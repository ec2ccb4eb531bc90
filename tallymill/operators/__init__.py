"""DataFrame-to-DataFrame operators. They take column names as arguments and work on any table."""
