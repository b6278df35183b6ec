"""Structured Streaming jobs over the message feed, chat log, producer slots and trip files."""
