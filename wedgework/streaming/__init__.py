"""Structured Streaming jobs over edge files and the arc event feed.

Each function takes a streaming DataFrame and an output folder, and returns a ``DataStreamWriter``
with its sink and checkpoint configured. Choose a trigger and call ``start()``. When restarted on
the same folder, a job resumes from its checkpoint without losing or duplicating input.
"""
