"""Readers and writers for typed tables and edge-list text, and utilities for splitting large files."""
