"""Landing files, raw feeds, tables and published exports."""
