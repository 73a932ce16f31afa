"""Structured Streaming jobs: order counts per day as rows arrive, and export files merged into
the order table as they land.  Progress lives in the streaming checkpoint, so a restarted job
resumes where it stopped without losing or repeating input."""
