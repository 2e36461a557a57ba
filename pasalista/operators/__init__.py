"""DataFrame-to-DataFrame operators of the attendance analytics."""
