"""Streaming upserts of the play feed and the live views they keep."""
