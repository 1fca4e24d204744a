"""Stored tables, upload decoding, versioned snapshots and exports."""
