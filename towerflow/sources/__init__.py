"""Readers for the topic, the user table and the event archive."""
