"""Table readers and writers: history, distances, request messages, the store and sinks."""
