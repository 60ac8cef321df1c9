"""Surveillance feeds: requests, saved responses, upserts and revisions."""
