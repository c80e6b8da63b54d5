"""Listening analytics computed from plays and the song catalog."""
