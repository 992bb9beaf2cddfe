"""Encode texts as token ids and pack them into training sequences."""
