"""Streaming queries that update tables as readings arrive.

Stations can upload backlogs months late, and that late data must still be processed, so no stream
uses a watermark. Results depend only on the readings seen so far, regardless of arrival order,
batch boundaries or restarts.
"""
