"""Readers: CSV folders, landed feed files, bucket listings and archives."""
