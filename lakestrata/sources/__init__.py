"""Readers: source snapshots, databases, raw folders and landed text."""
