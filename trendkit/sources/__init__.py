"""Readers: stored tables, interval count folders, keyed CSV lines, document collections, post streams."""
