"""Runtime utilities shared by all jobs: sessions, scratch storage, size checks and Arrow conversions."""
