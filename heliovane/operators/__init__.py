"""DataFrame-to-DataFrame operators, independent of the storage layer."""
