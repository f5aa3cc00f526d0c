"""I/O for log directories, documents, persisted tables and scratch storage."""
