"""Streaming jobs that update tables as interval rows arrive.

Rows can arrive months late and must still be counted, so no job drops late data with a watermark.
Each job stores its tables and checkpoint under one path, and resumes from that checkpoint when
restarted with the same path.
"""
