"""Table readers, file scanners and sinks."""
